"""Column helpers and small operators on made-up rows with odd values."""

from __future__ import annotations

import datetime
import decimal

from pyspark.sql import functions as F

from lakeworks.functions import (
    cast_columns,
    cast_or_default,
    parse_amounts,
    parse_dates,
    with_date_keys,
    with_year,
)
from lakeworks.operators import (
    attach_dimension,
    count_where,
    drop_nulls,
    drop_short_rows,
    enrich_left,
    fill_nulls,
    filter_range,
    group_means,
    head,
    project,
    sort_rows,
    total_and_mean,
)

ODD_TEXT = ["", "\\N", "Não Disponível", "$4.99", "4,99", "10,000+", "12.30", "NaN", "3000000000", " 42 ", None]


def test_casts_turn_junk_into_null_or_default(spark):
    df = spark.createDataFrame([(v,) for v in ODD_TEXT], "v string")
    typed = cast_columns(df.withColumn("d", F.col("v")), {"v": "bigint", "d": "double"}).collect()
    assert [r.v for r in typed] == [None, None, None, None, None, None, None, None, 3000000000, 42, None]
    assert [r.d for r in typed][6] == 12.3 and str([r.d for r in typed][7]) == "nan"
    defaulted = [r.v for r in cast_or_default(df, "v", "int").collect()]
    assert defaulted == [0, 0, 0, 0, 0, 0, 0, 0, 0, 42, 0]


def test_amounts_with_marks_and_decimal_comma(spark):
    df = spark.createDataFrame([("$4.99",), ("10,000+",), ("Everyone",), ("4,99",), ("1.234,50",)], "p string")
    dot = [r.p for r in parse_amounts(df, ["p"]).collect()]
    assert dot[:3] == [decimal.Decimal("4.99"), decimal.Decimal("10000.00"), None]
    comma = [r.p for r in parse_amounts(df, ["p"], strip="$+", decimal_mark=",").collect()]
    assert comma[3:] == [decimal.Decimal("4.99"), decimal.Decimal("1234.50")]


def test_dates_years_and_keys(spark):
    df = spark.createDataFrame([("2021-13-40", "1999"), ("2013-02-11", " 2013 "), ("", "n/a")], "d string, y string")
    out = with_date_keys(with_year(parse_dates(df, {"d": "yyyy-MM-dd"}), "y", "ano"), "d", {"folder": "yyyy/MM/dd"}).collect()
    assert [r.d for r in out] == [None, datetime.date(2013, 2, 11), None]
    assert [r.ano for r in out] == [1999, 2013, None]
    assert [r.folder for r in out] == [None, "2013/02/11", None]


def test_filters_fills_and_short_rows(spark):
    df = spark.createDataFrame([(1999, None), (2000, 5.0), (2001, None), (None, 1.0)], "ano int, nota double")
    assert [r.ano for r in filter_range(df, "ano", 2000, None, closed="neither").collect()] == [2001]
    assert sorted(r.ano for r in filter_range(df, "ano", 2000, 2001).collect()) == [2000, 2001]
    assert drop_nulls(df).count() == 1 and drop_nulls(df, ["ano"]).count() == 3
    assert sorted(r.nota for r in fill_nulls(df, {"nota": 0.0}).collect()) == [0.0, 0.0, 1.0, 5.0]
    # Made-up CSV lines: a quoted comma does not split a field.
    lines = spark.createDataFrame([('a,"b,c",d',), ("a,b",), ('"x,y,z",w,v,u',)], "value string")
    assert [r.value for r in drop_short_rows(lines, "value", ",", 3).collect()] == ['a,"b,c",d', '"x,y,z",w,v,u']


def test_project_joins_and_summaries(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "car long, dias int")
    dim = spark.createDataFrame([(1, "Gol"), (2, "Uno")], "car long, modelo string")
    assert attach_dimension(fact, dim, "car").count() == 2
    enriched = sorted(tuple(r) for r in enrich_left(fact, dim, "car", ["modelo"]).collect())
    assert enriched == [(1, 10, "Gol"), (2, 20, "Uno"), (3, None, None)]
    shaped = project(fact, {"id": "car", "tipo": F.lit("locacao")}).first()
    assert (shaped.id, shaped.tipo) == (1, "locacao")
    counts = count_where(fact, {"longas": F.col("dias") > 15, "sem_dias": F.col("dias").isNull()}).first()
    assert (counts.longas, counts.sem_dias) == (1, 1)
    empty = total_and_mean(fact.filter("car > 9"), "dias").first()
    assert (empty.total, empty.mean) == (None, 0.0)
    means = group_means(fact.withColumn("g", F.lit("x")), ["g"], {"media": "dias"}, count_as="n").first()
    assert (means.media, means.n) == (15.0, 3)


def test_sort_and_head_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("B",), ("á",), ("a",)], "s string")
    assert [r.s for r in sort_rows(df, [("s", True)]).collect()] == ["B", "a", "b", "á"]
    assert [r.s for r in head(df, 2, [("s", False)]).collect()] == ["á", "b"]

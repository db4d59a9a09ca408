"""Operators and column helpers on small invented rows, including odd cases."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from lakeworks.functions.hashing import uniform, with_uniform_int
from lakeworks.functions.labels import film_generation, pandemic_period, people_generation
from lakeworks.functions.paths import path_date
from lakeworks.functions.text import name_words
from lakeworks.operators.aggregates import arg_max, dedup_by_key, first_last, frequencies, pick_one, stage_counts, word_count
from lakeworks.operators.filters import filter_any_of, split_complete
from lakeworks.operators.joins import key_violations, lookup_with_fallback, merge_sources
from lakeworks.operators.ranking import number_rows, top_k


def test_pick_one_orders_by_votes_rating_then_title(spark):
    rows = [("a", 10, 5.0, "z"), ("a", 10, 5.0, "b"), ("a", 10, 7.0, "y"), ("a", 3, 9.0, "c"), ("b", None, 1.0, "q"), ("b", 0, 1.0, "r")]
    df = spark.createDataFrame(rows, "k string, v bigint, r double, t string")
    out = {r.k: (r.v, r.r, r.t) for r in dedup_by_key(df, ["k"], [("v", False), ("r", False), ("t", True)]).collect()}
    assert out == {"a": (10, 7.0, "y"), "b": (0, 1.0, "r")}


def test_pick_one_hot_key_matches_window(spark):
    # One key holds most rows; the partial aggregate must pick the same row as a full sort.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        (F.col("id") * 7919 % 1000).alias("v"),
        F.col("id").cast("string").alias("t"),
    )
    got = {r.k: (r.v, r.t) for r in pick_one(df, ["k"], [("v", False), ("t", True)]).collect()}
    hot = df.filter("k = 'hot'").orderBy(F.col("v").desc(), F.col("t")).first()
    assert got["hot"] == (hot.v, hot.t)


def test_arg_max_skips_null_and_nan(spark):
    df = spark.createDataFrame([("x", float("nan")), ("y", None), ("z", -3.0), ("w", -3.0)], "n string, m double")
    row = arg_max(df, "m", ["n"], [("n", True)]).first()
    assert (row.n, row.m) == ("w", -3.0)


def test_number_rows_is_gapless_and_ordered(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("c"), F.col("id").cast("string").alias("key"))
    out = number_rows(df, [("c", False), ("key", True)], "n", partitions=7).collect()
    assert sorted(r.n for r in out) == list(range(1, 1001))
    by_n = sorted(out, key=lambda r: r.n)
    assert [(r.c, r.key) for r in by_n] == sorted(((r.c, r.key) for r in out), key=lambda x: (-x[0], x[1]))


def test_number_rows_within_groups_spanning_partitions(spark):
    # One group holds most rows and spans several partitions; a null group is numbered too.
    df = spark.range(3000).select(
        F.when(F.col("id") < 2500, F.lit("hot")).when(F.col("id") < 2900, F.lit("b")).alias("g"),
        (F.col("id") * 7 % 3000).alias("v"),
    )
    out = number_rows(df, [("v", True)], "n", by=["g"], partitions=6).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.g, []).append((r.v, r.n))
    for rows in groups.values():
        rows.sort()
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))
    assert {g: len(v) for g, v in groups.items()} == {"hot": 2500, "b": 400, None: 100}


def test_top_k_ranks(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, v int")
    assert [(r.rank, r.id) for r in top_k(df, 3, [("v", False), ("id", True)]).collect()] == [(1, 2), (2, 5), (3, 8)]


@pytest.mark.parametrize(
    "year,film,people,period",
    [
        (1943, "Pré-Século XX", None, "Pré-Pandemia"),
        (1944, "Pré-Século XX", "Baby Boomers", "Pré-Pandemia"),
        (1945, "Pré-Século XX", "Baby Boomers", "Pré-Pandemia"),
        (1946, "Baby Boomers", "Baby Boomers", "Pré-Pandemia"),
        (1964, "Baby Boomers", "Baby Boomers", "Pré-Pandemia"),
        (1965, "Geração X", "Geração X", "Pré-Pandemia"),
        (1979, "Geração X", "Geração X", "Pré-Pandemia"),
        (1980, "Millennials", "Millennials", "Pré-Pandemia"),
        (1994, "Millennials", "Millennials", "Pré-Pandemia"),
        (1995, "Geração Z", "Geração Z", "Pré-Pandemia"),
        (2012, "Geração Z", "Geração Z", "Pré-Pandemia"),
        (2013, "Geração Alpha", "Geração Z", "Pré-Pandemia"),
        (2015, "Geração Alpha", "Geração Z", "Pré-Pandemia"),
        (2016, "Geração Alpha", None, "Pré-Pandemia"),
        (2019, "Geração Alpha", None, "Pré-Pandemia"),
        (2020, "Geração Alpha", None, "Durante-Pandemia"),
        (2022, "Geração Alpha", None, "Durante-Pandemia"),
        (2023, "Geração Alpha", None, "Pós-Pandemia"),
    ],
)
def test_bucket_boundaries(spark, year, film, people, period):
    row = spark.range(1).select(
        film_generation(F.lit(year)).alias("f"), people_generation(F.lit(year)).alias("p"), pandemic_period(F.lit(year)).alias("q")
    ).first()
    assert (row.f, row.p, row.q) == (film, people, period)


def test_draws_do_not_depend_on_partitioning(spark):
    base = spark.range(500).withColumnRenamed("id", "key")
    a = with_uniform_int(base, "y", 1945, 2010, "key", 42).collect()
    b = with_uniform_int(base.repartition(13), "y", 1945, 2010, "key", 42).collect()
    assert sorted((r.key, r.y) for r in a) == sorted((r.key, r.y) for r in b)
    ys = [r.y for r in a]
    assert min(ys) >= 1945 and max(ys) <= 2010


def test_uniform_matches_md5_rule(spark):
    import hashlib

    u = spark.range(1).select(uniform(42, "id", F.lit(7)).alias("u")).first().u
    assert math.isclose(u, int(hashlib.md5(b"42:id:7").hexdigest()[:8], 16) / 2**32)


def test_undated_path_fails(spark):
    df = spark.createDataFrame([("raw/x/2024/02/30/f.csv",)], "p string")  # made-up path with an impossible date
    with pytest.raises(Exception, match="no load date"):
        df.select(path_date("p")).collect()
    ok = spark.createDataFrame([("/lake/2023/01/01/raw/movies/2024/05/23/f.csv",)], "p string")
    assert ok.select(path_date("p")).first()[0] == datetime.date(2023, 1, 1)
    assert ok.select(path_date("p", after="movies")).first()[0] == datetime.date(2024, 5, 23)


def test_load_dates_are_parsed_once_per_path(spark):
    paths = [("movies/2024/05/23/f.csv",), ("movies/2024/05/23/f.csv",), ("2024/1/1 2024/02/29/x/2023/01/01",), (None,), ("",)]
    df = spark.createDataFrame(paths, "p string")  # made-up paths, two of them without a date
    assert df.select(path_date("p").alias("d"))._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 1
    days = [datetime.date(2024, 5, 23), datetime.date(2024, 5, 23), datetime.date(2024, 2, 29)]
    assert [r.d for r in df.filter("p > ''").select(path_date("p").alias("d")).collect()] == days
    assert [r.d for r in df.select(path_date("p", strict=False).alias("d")).collect()] == [*days, None, None]
    with pytest.raises(Exception, match="no load date yyyy/MM/dd in path: null"):
        df.filter("p IS NULL").select(path_date("p")).collect()


def test_split_complete_reports_missing_fields(spark):
    df = spark.createDataFrame([("t", 0.0, ["x"]), ("", 5.0, []), (None, None, None)], "titulo string, nota double, paises array<string>")
    ok, bad = split_complete(df, ["titulo", "nota", "paises"])
    assert ok.count() == 0
    assert sorted(r.missing for r in bad.collect()) == sorted([["nota"], ["titulo", "paises"], ["titulo", "nota", "paises"]])


def test_any_of_groups_ignore_case(spark):
    df = spark.createDataFrame([(250, "x", "y"), (10, "PARDA", "F"), (10, "parda", "M")], "code int, raca string, sexo string")
    kept = filter_any_of(df, [["code > 200"], [F.lower("raca") == "parda", F.col("sexo") == "F"]])
    assert sorted(r.code for r in kept.collect()) == [10, 250]


def test_lookup_falls_back_to_smallest_equal_title(spark):
    wanted = spark.createDataFrame([(1, "A"), (9, "B"), (8, " B"), (7, None)], "wid long, wt string")
    catalog = spark.createDataFrame([(1, "Z"), (5, "B"), (3, "B")], "id long, title string")
    out = {r.wid: (r.matched_by, r.resolved_id) for r in lookup_with_fallback(wanted, catalog, "wid", "wt").collect()}
    assert out == {1: ("id", 1), 9: ("title", 3), 8: ("none", None), 7: ("none", None)}


def test_full_merge_keeps_both_sides(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    right = spark.createDataFrame([("b", 3), ("c", 4)], "id string, v int")
    rows = sorted(tuple(r) for r in merge_sources(left, right, "id").collect())
    assert rows == [("a", 1, None), ("b", 2, 3), ("c", None, 4)]


def test_key_violations(spark):
    t = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k long, v string")
    out = sorted((tuple(r) for r in key_violations({"t": (t, "k")}).collect()), key=repr)
    assert out == sorted([("t", None, "null", 1), ("t", 1, "repeated", 2)], key=repr)


def test_word_count_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (None,)], "s string")
    assert {r.word: r.n for r in word_count(df, "s").collect()} == {"a": 1, "b": 1, "": 3}


def test_name_words_compose_decomposed_letters(spark):
    # Made-up synopses: decomposed accents (NFD), a longer word, and a name glued to a mark that does not compose.
    rows = [("Vera\u0303o e amores, VERA\u0303O!",), ("Amor\u0360x amor Amores",), ("Sem nomes aqui",)]
    df = spark.createDataFrame(rows, "s string")
    words = [r.word for r in name_words(df, "s", ["Amor", "Verão"]).collect()]
    assert sorted(words) == sorted(["Verão", "VERÃO", "Amor", "amor"])


def test_stage_counts_in_one_pass(spark):
    df = spark.createDataFrame([("Drama,Romance", "2001"), ("Drama", "1999"), (None, "x"), ("Romance", "n/a")], "g string, y string")
    row = stage_counts(df, [("genre", F.col("g").contains("Romance")), ("year", F.col("y").try_cast("int").isNotNull())]).first()
    assert (row.input, row.genre, row.year) == (4, 2, 1)


def test_first_last_by_position_not_by_value(spark):
    # Made-up sales: the last record by position is not the latest date.
    df = spark.createDataFrame([(1, "2023-01-05"), (2, "2023-03-27"), (3, "2023-01-31")], "id int, d string")
    row = first_last(df, "d", "id").first()
    assert (row.first_d, row.last_d) == ("2023-01-05", "2023-01-31")


def test_frequencies_share(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    out = {r.c: (r.rows, r.share) for r in frequencies(df, ["c"], share=True).collect()}
    assert out == {"a": (2, 0.5), "b": (1, 0.25), None: (1, 0.25)}

"""Text reports on actors and their box office, from the lines of comma-separated files.

A line holds actor, total gross, number of films, average gross, top film and that film's
gross. The reports are the actor with most films, the mean gross, the actor with the best
average, how often each top film appears, and all actors by gross.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.aggregates import pick_one
from lakeworks.operators.ranking import number_rows
from lakeworks.session import materialize, read_named, run_dir

#: A comma and the field after it, which double quotes may enclose.
FIELD = r',(\s*"[^"]*(?:""[^"]*)*"|[^,]*)'
FIELDS = ["ator", "total", "filmes", "media", "filme", "receita"]
PLACE = [("source_path", True), ("line_no", True), ("line", True)]


def _unquoted(field: Column) -> Column:
    inner = F.regexp_extract(F.trim(field), r'(?s)^"(.*)"$', 1)
    return F.trim(F.when(F.trim(field).startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field))


def actor_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of the lines after the header that have six fields; an unreadable number is 0."""
    found = lines.filter("line_no > 1").withColumn(
        "fields", F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD), F.lit(1))
    )
    rows = found.filter(F.size("fields") >= len(FIELDS)).select(
        "source_path", "line_no", "line", *[_unquoted(F.col("fields")[i]).alias(name) for i, name in enumerate(FIELDS)]
    )
    number = lambda name, kind: F.coalesce(F.col(name).try_cast(kind), F.lit(0).cast(kind))
    return rows.withColumns(
        {"filmes": number("filmes", "bigint"), "media": number("media", "decimal(28,6)"), "receita": number("receita", "decimal(28,6)")}
    )


def _plain(number: str) -> Column:
    """A decimal with at least one digit after the point and no needless zeros."""
    return F.regexp_replace(F.col(number).cast("string"), r"(\.\d+?)0+$", "$1")


def actor_text_reports(lines: DataFrame, folder: str) -> DataFrame:
    """Write each report under ``folder`` as text, lines in order, and return all lines.

    Returns ``relatorio`` (1 to 5), ``linha`` from 1, and ``texto``. Ties go by file and line
    number. Without rows the reports are empty.
    """
    rows = materialize(actor_rows(lines))
    first = lambda metric: pick_one(rows, [], [(metric, False), *PLACE]).withColumn("linha", F.lit(1).cast("bigint"))
    mean = rows.agg(F.round(F.avg("receita"), 2).alias("valor")).filter("valor IS NOT NULL").withColumn("linha", F.lit(1).cast("bigint"))
    films = number_rows(rows.groupBy("filme").agg(F.count(F.lit(1)).alias("n")), [("filme", True)], "linha")
    by_gross = number_rows(rows.select("ator", "receita", *[name for name, _ in PLACE]), [("receita", False), *PLACE], "linha")
    texts = [
        (first("filmes"), F.concat(F.lit("Ator: "), "ator", F.lit(" com "), "filmes", F.lit(" filmes"))),
        (mean, F.concat(F.lit("A média da receita é "), F.col("valor").cast("decimal(28,2)"))),
        (first("media"), F.concat(F.lit("O ator de maior media é "), "ator", F.lit(" com "), _plain("media"), F.lit(" por filme"))),
        (films, F.concat("linha", F.lit(" - "), "filme", F.lit(" aparece "), "n")),
        (by_gross, F.concat("ator", F.lit(" - "), _plain("receita"))),
    ]
    reports = None
    for number, (report, text) in enumerate(texts, 1):
        report = report.select(F.lit(number).alias("relatorio"), "linha", text.alias("texto"))
        report.orderBy("linha").select("texto").write.text(f"{folder.rstrip('/')}/relatorio-{number}")
        reports = report if reports is None else reports.unionByName(report)
    return reports


def run_actor_text_reports(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    return actor_text_reports(read_named(spark, root, "actor_lines"), lake or run_dir(spark, "actor_text_reports"))

"""Franchise films: landed detail records to the trusted zone and the refined
franchise dimension, and the franchise questions asked of them.

Franchises are few, so every per-franchise aggregate has a handful of groups
holding all rows. These are declarative aggregates with partial aggregation
(distinct counts are planned as a first aggregate on (franchise, id)), so no
reducer receives a whole franchise. Money is summed as exact decimals.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.casting import iso_date
from lakeworks.functions.collections import join_list
from lakeworks.functions.labels import FRANCHISE_DEFAULT, FRANCHISE_RULES, franchise, label_by_contains, label_by_regex
from lakeworks.functions.paths import path_date
from lakeworks.functions.text import name_words
from lakeworks.operators.aggregates import exact_mean, pick_one
from lakeworks.session import read_named, run_dir
from lakeworks.sources.files import read_json_records
from lakeworks.sources.sinks import write_dated, write_json_chunks, write_tables

MONEY = ["orcamento", "receita", "bilheteira"]
DETAIL_FIELDS = [
    "id",
    "titulo",
    "data_lancamento",
    "nota_media",
    "popularidade",
    "id_imdb",
    "orcamento",
    "receita",
    "bilheteira",
    "pais_producao",
    "sinopse",
    "generos",
]

# Names looked up in synopses by default.
MENTION_NAMES = ["Amor", "Noite", "Verão", "Destino", "Segredo"]


def money(c: str | Column) -> Column:
    """Money text as an exact decimal ('12.5e6' reads as 12500000); unreadable gives null."""
    v = F.col(c) if isinstance(c, str) else c
    return v.try_cast("decimal(38,6)")


def money_double(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).try_cast("double")


# ------------------------------------------------------------- trusted, refined


def trusted_details(raw: DataFrame, path_col: str = "source_path") -> DataFrame:
    """Typed detail rows: one date and three money columns parsed, lists kept, load date ``dt``."""
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        "titulo",
        iso_date("data_lancamento").alias("data_lancamento"),
        F.col("nota_media").cast("double").alias("nota_media"),
        F.col("popularidade").cast("double").alias("popularidade"),
        "id_imdb",
        *[money_double(m).alias(m) for m in MONEY],
        "pais_producao",
        "sinopse",
        "generos",
        path_date(path_col).alias("dt"),
    )


def franchise_films(
    details: DataFrame, rules: Sequence[tuple[str, str]] = FRANCHISE_RULES, default: str = FRANCHISE_DEFAULT
) -> DataFrame:
    """Refined franchise film rows: lists flattened to text, whole-number money, a franchise label.

    The label is that of the first ``(text, label)`` rule whose text the title
    contains (case-sensitive); other titles, null ones too, take ``default``.
    """
    return details.select(
        "id_imdb",
        "titulo",
        iso_date("data_lancamento").alias("data_lancamento"),
        F.col("nota_media").cast("double").alias("nota_media"),
        F.col("popularidade").cast("double").alias("popularidade"),
        *[money(m).try_cast("bigint").alias(m) for m in MONEY],
        join_list("pais_producao").alias("pais_producao"),
        "sinopse",
        join_list("generos").alias("generos"),
        label_by_contains("titulo", rules, default).alias("franquia"),
    )


# ------------------------------------------------------------------ questions


def records(details: DataFrame) -> DataFrame:
    """Distinct detail records with their franchise label."""
    return details.distinct().select(*DETAIL_FIELDS).withColumn("franquia", franchise("titulo"))


METRICS = ["popularidade", "nota_media", "bilheteira", "orcamento"]


def franchise_leaders(recs: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per (franchise, metric), the record with the largest value; ties by id, then title."""
    values = {
        "popularidade": F.col("popularidade").cast("double"),
        "nota_media": F.col("nota_media").cast("double"),
        "bilheteira": money_double("bilheteira"),
        "orcamento": money_double("orcamento"),
    }
    long = recs.select(
        "franquia",
        "id",
        "titulo",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metrica"), values[m].alias("valor")) for m in metrics])).alias("m"),
    ).select("franquia", "m.metrica", "id", "titulo", "m.valor")
    valid = long.filter(F.col("valor").isNotNull() & ~F.isnan("valor"))
    best = pick_one(valid, ["franquia", "metrica"], [("valor", False), ("id", True), ("titulo", True)])
    return best.select("franquia", "metrica", "id", "titulo", "valor")


def franchise_kpis(recs: DataFrame) -> DataFrame:
    """Per franchise: distinct films, total budget and box office, mean popularity and rating."""
    return recs.groupBy("franquia").agg(
        F.count_distinct("id").alias("filmes"),
        F.sum(money("orcamento")).cast("double").alias("orcamento_total"),
        F.sum(money("bilheteira")).cast("double").alias("bilheteira_total"),
        exact_mean("popularidade").alias("media_popularidade"),
        exact_mean("nota_media").alias("media_nota"),
    )


def franchise_timeline(recs: DataFrame) -> DataFrame:
    """Budget against box office per franchise and release year; undated records left out."""
    dated = recs.withColumn("ano", F.year(iso_date("data_lancamento"))).filter(F.col("ano").isNotNull())
    return dated.groupBy("franquia", "ano").agg(
        F.count_distinct("id").alias("filmes"),
        F.sum(money("orcamento")).cast("double").alias("orcamento_total"),
        F.sum(money("bilheteira")).cast("double").alias("bilheteira_total"),
    )


def budget_correlation(
    details: DataFrame, rules: Sequence[tuple[str, str]] = FRANCHISE_RULES, default: str = FRANCHISE_DEFAULT
) -> DataFrame:
    """Per franchise, the Pearson correlation of budget with box office, popularity and rating.

    ``rules`` are (pattern, label) pairs, of which the first match gives a record's franchise.
    A record landed in several files counts once. The correlation is null where fewer than two
    records hold both values, or one of the values never changes.
    """
    recs = details.select(*DETAIL_FIELDS).distinct().withColumn("franquia", label_by_regex("titulo", rules, default))
    values = {"bilheteira": money_double("bilheteira"), "popularidade": F.col("popularidade"), "nota_media": F.col("nota_media")}
    number = lambda c: F.when(~F.isnan(c), c)
    pairs = [F.struct(F.lit(name).alias("metrica"), number(value).alias("valor")) for name, value in values.items()]
    long = recs.select("franquia", number(money_double("orcamento")).alias("x"), F.explode(F.array(*pairs)).alias("m"))
    both = F.col("x").isNotNull() & F.col("m.valor").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("m.valor"))
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return long.groupBy("franquia", F.col("m.metrica").alias("metrica")).agg(
        F.count(x).alias("registros"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(x, y)))).alias("correlacao"),
    )


def name_mentions(
    recs: DataFrame, names: Sequence[str] = MENTION_NAMES, text: str = "sinopse", group: str = "franquia"
) -> DataFrame:
    """Whole-word, case-insensitive mentions of ``names`` in NFC-normalized text.

    Words are maximal runs of letters. The names list is a parameter of a few
    entries, so it is broadcast to the matched words. Shares are of all
    mentions of the names within the group.
    """
    spark = recs.sparkSession
    wanted = spark.createDataFrame([(n, unicodedata.normalize("NFC", n).lower()) for n in names], "nome string, _low string")
    words = name_words(recs.select(group, "id", text), text, list(names), "word")
    hits = words.join(F.broadcast(wanted), F.lower(F.col("word")) == F.col("_low"))
    per_name = hits.groupBy(group, "nome").agg(
        F.count(F.lit(1)).alias("mencoes"), F.count_distinct("id").alias("filmes")
    )
    # At most len(names) rows per group reach this window.
    total = F.sum("mencoes").over(Window.partitionBy(group))
    return per_name.select(group, "nome", "mencoes", "filmes", (F.col("mencoes") / total).alias("share"))


def genre_counts(recs: DataFrame, placeholder: str = "Não Disponível") -> DataFrame:
    """Per (franchise, genre): distinct films listing the genre; null and placeholder genres left out."""
    genres = recs.select("franquia", "id", F.explode(F.array_distinct("generos")).alias("genero"))
    kept = genres.filter(F.col("genero").isNotNull() & (F.col("genero") != placeholder))
    return kept.groupBy("franquia", "genero").agg(F.count_distinct("id").alias("filmes"))


# ---------------------------------------------------------------- jobs on tables


def _records(spark: SparkSession, root: str) -> DataFrame:
    return records(read_named(spark, root, "detail_records"))


def run_franchise_leaders(spark: SparkSession, root: str) -> DataFrame:
    return franchise_leaders(_records(spark, root))


def run_franchise_kpis(spark: SparkSession, root: str) -> DataFrame:
    return franchise_kpis(_records(spark, root))


def run_franchise_timeline(spark: SparkSession, root: str) -> DataFrame:
    return franchise_timeline(_records(spark, root))


def run_franchise_genre_counts(spark: SparkSession, root: str) -> DataFrame:
    return genre_counts(_records(spark, root))


def run_budget_success_correlation(spark: SparkSession, root: str) -> DataFrame:
    return budget_correlation(read_named(spark, root, "detail_records"))


def run_synopsis_name_mentions(spark: SparkSession, root: str) -> DataFrame:
    return name_mentions(_records(spark, root))


def run_trusted_franchise_details(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Landed detail records to the trusted zone; returns the rows of the written table."""
    lake = lake or run_dir(spark, "trusted_franchise_details")
    path = f"{lake}/trusted/filmes_json"
    write_dated(trusted_details(read_named(spark, root, "detail_records")), path)
    return spark.read.parquet(path)


def run_refined_franchise_films(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Detail records to the refined franchise dimension ``dim_filmes``; returns the written rows."""
    lake = lake or run_dir(spark, "refined_franchise_films")
    paths = write_tables({"dim_filmes": franchise_films(read_named(spark, root, "detail_records"))}, f"{lake}/refined")
    return spark.read.parquet(paths["dim_filmes"])


def run_raw_detail_records(spark: SparkSession, root: str, lake: str | None = None, day: date | None = None) -> DataFrame:
    """Land detail records as JSON files of at most 100 under the folder of ``day`` (today); returns the rows read back."""
    records = read_named(spark, root, "detail_records").select(*DETAIL_FIELDS, "source_path")
    path = f"{lake or run_dir(spark, 'raw_detail_records')}/raw/api/json/{day or date.today():%Y/%m/%d}"
    write_json_chunks(records, path)
    return read_json_records(spark, path, records.schema)

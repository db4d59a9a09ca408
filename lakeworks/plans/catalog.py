"""Film detail catalog: resolving wanted films, extracting complete detail
records, and profiling the catalog's titles and synopses.

Wanted requests are resolved with two left joins against the catalog: one on
the id, one on a title table made unique beforehand (smallest id per title),
so no request is multiplied. Completeness is checked before any cast, on the
values as the catalog gives them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.collections import pluck
from lakeworks.functions.hashing import sha1_hex
from lakeworks.operators.aggregates import word_count
from lakeworks.operators.filters import missing_fields
from lakeworks.operators.joins import lookup_with_fallback
from lakeworks.operators.ranking import sample_rows
from lakeworks.session import materialize, read_named, run_dir
from lakeworks.sources.sinks import write_json_chunks, write_tables

# Text that stands for an unknown money value, and the genre list of a film without genres.
NOT_AVAILABLE = "Não Disponível"

# Field checks of a resolved detail record, in report order.
REQUIRED = ["titulo", "data_lancamento", "nota_media", "popularidade", "id_imdb", "pais_producao", "sinopse", "generos"]


def wanted_requests(wanted: DataFrame) -> DataFrame:
    """Distinct wanted (id, title) with the number of times each was requested."""
    return wanted.groupBy(F.col("id").alias("wanted_id"), F.col("title").alias("wanted_title")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def resolve_wanted(wanted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each distinct request with how it resolves: 'id', 'title' or 'none', and the resolved id."""
    return lookup_with_fallback(wanted_requests(wanted), catalog, "wanted_id", "wanted_title")


def detail_record(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map resolved requests to the twelve raw detail fields (misses are left out).

    Money becomes decimal text, 'Não Disponível' when unknown; box office
    copies revenue; lists become their names in order, with a placeholder
    list when the genres are absent.
    """
    hits = resolved.filter(F.col("matched_by") != "none")
    joined = hits.join(catalog.withColumnRenamed("id", "_cid"), F.col("resolved_id") == F.col("_cid"))
    na = F.lit(NOT_AVAILABLE)
    receita = F.coalesce(F.col("revenue").cast("string"), na)
    return joined.select(
        "wanted_id",
        "wanted_title",
        F.col("_cid").alias("id"),
        F.col("title").alias("titulo"),
        F.col("release_date").alias("data_lancamento"),
        F.col("vote_average").alias("nota_media"),
        F.col("popularity").alias("popularidade"),
        F.col("imdb_id").alias("id_imdb"),
        F.coalesce(F.col("budget").cast("string"), na).alias("orcamento"),
        receita.alias("receita"),
        receita.alias("bilheteira"),
        pluck("production_countries", "name").alias("pais_producao"),
        F.col("overview").alias("sinopse"),
        pluck("genres", "name", F.array(na)).alias("generos"),
        "matched_by",
    )


def completeness(details: DataFrame) -> DataFrame:
    """Add ``missing``: the names of the fields that fail, in report order."""
    return details.withColumn("missing", missing_fields(details, REQUIRED))


def extract_details(wanted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolved requests mapped to detail fields, with their failing fields listed."""
    return completeness(detail_record(resolve_wanted(wanted, catalog), catalog))


def incomplete_report(wanted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolved requests whose catalog row fails a field check, with the failing names.

    Checks run on the catalog values: an absent genre list passes, an empty one fails.
    """
    resolved = resolve_wanted(wanted, catalog).filter(F.col("matched_by") != "none")
    joined = resolved.join(catalog.withColumnRenamed("id", "_cid"), F.col("resolved_id") == F.col("_cid"))
    checks = {
        "titulo": F.col("title").isNull() | (F.col("title") == ""),
        "data_lancamento": F.col("release_date").isNull() | (F.col("release_date") == ""),
        "nota_media": F.col("vote_average").isNull() | (F.col("vote_average") == 0),
        "popularidade": F.col("popularity").isNull() | (F.col("popularity") == 0),
        "id_imdb": F.col("imdb_id").isNull() | (F.col("imdb_id") == ""),
        "pais_producao": F.col("production_countries").isNull() | (F.size("production_countries") == 0),
        "sinopse": F.col("overview").isNull() | (F.col("overview") == ""),
        "generos": F.coalesce(F.size("genres") == 0, F.lit(False)),
    }
    flagged = joined.select(
        "wanted_id", "wanted_title", F.col("_cid").alias("id"), missing_fields(joined, REQUIRED, checks).alias("missing")
    )
    return flagged.filter(F.size("missing") > 0)


def extract_franchise_details(wanted: DataFrame, catalog: DataFrame, raw_root: str, load_date: str) -> DataFrame:
    """Extract complete detail records to raw JSON files of at most 100 records.

    Complete records go to ``raw_root/yyyy/MM/dd`` of ``load_date``; misses and
    incomplete records, with their failing fields, go to reports beside it.
    Returns the complete records as written.
    """
    details = materialize(extract_details(wanted, catalog))
    day = datetime.date.fromisoformat(load_date).strftime("%Y/%m/%d")
    complete = details.filter(F.size("missing") == 0).drop("missing")
    write_json_chunks(complete, f"{raw_root.rstrip('/')}/{day}", max_records=100)
    misses = resolve_wanted(wanted, catalog).filter(F.col("matched_by") == "none")
    write_tables(
        {"misses": misses, "incomplete": details.filter(F.size("missing") > 0)},
        f"{raw_root.rstrip('/')}/_reports/{day}",
    )
    return complete


def fingerprints(catalog: DataFrame) -> DataFrame:
    return catalog.select("id", sha1_hex("title").alias("title_sha1"), sha1_hex("overview").alias("overview_sha1"))


def catalog_sample(catalog: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    return sample_rows(catalog.select("id", "title"), n, "id", seed)


# ---------------------------------------------------------------- jobs on tables


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_named(spark, root, "wanted_films"), read_named(spark, root, "movie_details")


def run_wanted_film_resolution(spark: SparkSession, root: str) -> DataFrame:
    return resolve_wanted(*_inputs(spark, root))


def run_incomplete_detail_report(spark: SparkSession, root: str) -> DataFrame:
    return incomplete_report(*_inputs(spark, root))


def run_extract_franchise_details(
    spark: SparkSession, root: str, lake: str | None = None, load_date: str = "2024-06-30"
) -> DataFrame:
    lake = lake or run_dir(spark, "extract_franchise_details")
    extract_franchise_details(*_inputs(spark, root), f"{lake}/raw/api/json", load_date)
    written = spark.read.schema(
        "wanted_id bigint, wanted_title string, id bigint, titulo string, data_lancamento string, "
        "nota_media double, popularidade double, id_imdb string, orcamento string, receita string, "
        "bilheteira string, pais_producao array<string>, sinopse string, generos array<string>, matched_by string"
    ).json(f"{lake}/raw/api/json/*/*/*/")
    return written


def run_synopsis_word_count(spark: SparkSession, root: str) -> DataFrame:
    return word_count(read_named(spark, root, "movie_details"), "overview")


def run_catalog_sample(spark: SparkSession, root: str) -> DataFrame:
    return catalog_sample(read_named(spark, root, "movie_details"))


def run_title_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return fingerprints(read_named(spark, root, "movie_details"))

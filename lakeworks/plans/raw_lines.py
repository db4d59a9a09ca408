"""Raw film lines: landing, load dates, validation and credit profiles.

These jobs read every raw line. Counting distinct values per film or person
is planned by Spark as a first aggregate on (key, value) with map-side
combine, so the film that holds a large share of all lines is spread over
the shuffle by its values instead of landing in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.casting import try_long, year_date
from lakeworks.functions.paths import path_date
from lakeworks.operators.joins import lookup_by_name
from lakeworks.operators.ranking import number_rows
from lakeworks.plans.raw_zone import MISSING_NAME, RAW_FIELDS, land_raw_movies, read_landed_movies
from lakeworks.session import read_named, run_dir
from lakeworks.sources.files import file_manifest

# Values that stand for a missing value once trimmed.
PLACEHOLDERS = ["", "\\N", "n/a"]

# Parse check of the typed columns: the value, trimmed, must read as this.
READABLE = {
    "anoLancamento": lambda v: year_date(v).isNotNull(),
    "tempoMinutos": lambda v: F.trim(v).try_cast("int").isNotNull(),
    "notaMedia": lambda v: F.trim(v).try_cast("double").isNotNull(),
    "numeroVotos": lambda v: F.trim(v).try_cast("bigint").isNotNull(),
}

def named(raw: DataFrame) -> DataFrame:
    """Lines with a person name (null and '\\N' left out)."""
    return raw.filter(F.col("nomeArtista").isNotNull() & (F.col("nomeArtista") != MISSING_NAME))


def load_dates(raw: DataFrame) -> DataFrame:
    """Load dates in the raw paths with line and file counts; an undated path fails the job."""
    return (
        raw.select(path_date("source_path").alias("load_date"), "source_path")
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("source_path").alias("files"))
    )


def column_quality(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per text column: lines, nulls, placeholders, unreadable values and distinct values.

    Columns are unpivoted into (column, value) and counted per distinct value
    first, so parse checks run once per distinct value; a null id or
    source path fails the job.
    """
    cols = cols or [*RAW_FIELDS, "source_path"]
    long = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("v")) for c in cols])).alias("p")
    ).select("p.coluna", "p.v")
    per_value = long.groupBy("coluna", "v").agg(F.count(F.lit(1)).alias("n"))
    is_marker = F.trim("v").isin(PLACEHOLDERS)
    unreadable = F.lit(False)
    for name, ok in READABLE.items():
        unreadable = F.when(F.col("coluna") == name, ~ok(F.col("v"))).otherwise(unreadable)
    stats = per_value.groupBy("coluna").agg(
        F.sum("n").alias("linhas"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulos"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull() & is_marker, F.col("n"))), F.lit(0)).alias("marcadores"),
        F.coalesce(
            F.sum(F.when(F.col("v").isNotNull() & ~is_marker & unreadable, F.col("n"))), F.lit(0)
        ).alias("ilegiveis"),
        F.count("v").alias("distintos"),
    )
    required_null = F.col("coluna").isin("id", "source_path") & (F.col("nulos") > 0)
    # Raised in a filter, which runs whatever columns are read afterwards.
    error = F.raise_error(F.concat(F.lit("null values in required column "), F.col("coluna"))).cast("boolean")
    return stats.filter(F.when(required_null, error).otherwise(True)).select(
        "coluna",
        F.col("linhas").cast("bigint"),
        F.col("nulos").cast("bigint"),
        F.col("marcadores").cast("bigint"),
        F.col("ilegiveis").cast("bigint"),
        "distintos",
    )


def person_film_counts(raw: DataFrame) -> DataFrame:
    """Per credited person: distinct films and lines."""
    return (
        named(raw)
        .groupBy(F.col("nomeArtista").alias("nome_artista"))
        .agg(F.count_distinct("id").alias("filmes"), F.count(F.lit(1)).alias("linhas"))
    )


def film_credit_counts(raw: DataFrame) -> DataFrame:
    """Per film id: lines, distinct named persons and distinct files."""
    person = F.when(F.col("nomeArtista") != MISSING_NAME, F.col("nomeArtista"))
    return raw.groupBy("id").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct(person).alias("pessoas"),
        F.count_distinct("source_path").alias("arquivos"),
    )


def known_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (person, best-known film id) pairs."""
    ids = F.transform(F.split("titulosMaisConhecidos", ","), lambda t: F.trim(t))
    return (
        named(raw)
        .select(F.col("nomeArtista").alias("nome_artista"), F.explode(ids).alias("known_id"))
        .filter((F.col("known_id") != "") & (F.col("known_id") != MISSING_NAME))
        .distinct()
    )


def known_titles(raw: DataFrame) -> DataFrame:
    """Each person's best-known ids with the smallest known title of that film."""
    titles = raw.filter(F.col("tituloOriginal").isNotNull()).groupBy(F.col("id").alias("known_id")).agg(
        F.min("tituloOriginal").alias("titulo")
    )
    return known_pairs(raw).join(titles, "known_id", "left").select("nome_artista", "known_id", "titulo")


def known_title_frequencies(raw: DataFrame) -> DataFrame:
    """How many persons list each best-known id, numbered from 1, most listed first."""
    counts = known_pairs(raw).groupBy("known_id").agg(F.count(F.lit(1)).alias("pessoas"))
    return number_rows(counts, [("pessoas", False), ("known_id", True)], "n").select("n", "known_id", "pessoas")


def genre_tokens(raw: DataFrame) -> DataFrame:
    """Genre names used by the lines, with the number of lines carrying each."""
    tokens = F.array_distinct(
        F.filter(
            F.transform(F.split("genero", ","), lambda t: F.trim(t)), lambda t: (t != "") & (t != MISSING_NAME)
        )
    )
    return (
        raw.select(F.explode(tokens).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def genre_ids(raw: DataFrame, genres: DataFrame) -> DataFrame:
    """Genre names of the lines resolved to the listing service's ids (smallest id, case-insensitive)."""
    used = genre_tokens(raw)
    return lookup_by_name(used, "genre", genres, "name", "id", "genre_id").select("genre", "genre_id", "lines")


def stale_vote_lines(raw: DataFrame) -> DataFrame:
    """Per load date: lines, and lines whose vote count is below one the same film had on an earlier date.

    Vote counts only grow, so a lower count under a later date is stale. The
    lines are first counted per (film, date, votes), then the largest earlier
    count of each film comes from a window over that film's dates; no window
    ever holds a film's raw lines, so a film with a large share of all lines
    costs no more than its number of distinct (date, votes) pairs.
    """
    votes = raw.select(path_date("source_path").alias("load_date"), "id", try_long("numeroVotos").alias("votes"))
    per_value = votes.groupBy("id", "load_date", "votes").agg(F.count(F.lit(1)).alias("n"))
    # Every (date, votes) pair of the same film on strictly earlier dates.
    earlier = Window.partitionBy("id").orderBy(F.unix_date("load_date")).rangeBetween(Window.unboundedPreceding, -1)
    flagged = per_value.withColumn(
        "stale", F.coalesce(F.col("votes") < F.max("votes").over(earlier), F.lit(False))
    )
    return flagged.groupBy("load_date").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("stale"), F.col("n"))), F.lit(0)).cast("bigint").alias("stale_lines"),
    )


# ---------------------------------------------------------------- jobs on tables


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "movies_raw")


def run_stale_vote_lines(spark: SparkSession, root: str) -> DataFrame:
    return stale_vote_lines(_raw(spark, root))


def run_raw_load_dates(spark: SparkSession, root: str) -> DataFrame:
    return load_dates(_raw(spark, root))


def run_movies_raw_quality(spark: SparkSession, root: str) -> DataFrame:
    return column_quality(_raw(spark, root))


def run_actor_film_counts(spark: SparkSession, root: str) -> DataFrame:
    return person_film_counts(_raw(spark, root))


def run_film_credit_counts(spark: SparkSession, root: str) -> DataFrame:
    return film_credit_counts(_raw(spark, root))


def run_known_titles_resolution(spark: SparkSession, root: str) -> DataFrame:
    return known_titles(_raw(spark, root))


def run_known_title_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return known_title_frequencies(_raw(spark, root))


def run_genre_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    return genre_ids(_raw(spark, root), read_named(spark, root, "genre_list"))


def run_land_raw_movies(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Land every raw line in the raw zone and return the landed lines as read back."""
    lake = lake or run_dir(spark, "land_raw_movies")
    land_raw_movies(_raw(spark, root), f"{lake}/raw/local/csv")
    return read_landed_movies(spark, f"{lake}/raw/local/csv")


def run_raw_file_manifest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Land the raw lines, then list the landed files with size and load date."""
    lake = lake or run_dir(spark, "raw_file_manifest")
    land_raw_movies(_raw(spark, root), f"{lake}/raw/local/csv")
    files = file_manifest(spark, f"{lake}/raw/local/csv/movies", glob="*.csv")
    return files.withColumn("load_date", path_date(F.col("path"), after="movies"))


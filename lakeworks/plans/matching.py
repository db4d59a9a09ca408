"""One film, many records: merge film sources by id, and find catalog entries of the same film."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.casting import iso_date, try_long
from lakeworks.functions.paths import path_date
from lakeworks.functions.text import nfc
from lakeworks.operators.graphs import connected_components
from lakeworks.session import materialize, read_named

BLANK = r"^[\x20\x09-\x0D]*$"
DATE_OR_YEAR = r"^\d{4}(-\d{2}-\d{2})?$"


def _value(text: str, *missing: str) -> Column:
    """The text unchanged, or null if it is blank or one of the placeholders ``missing``."""
    return F.when(~F.col(text).rlike(BLANK) & ~F.col(text).isin(*missing), F.col(text))


def _film_values(source: str, rank: int, rows: DataFrame, film: str, title: str, released: str, votes: Column, seen: Column, entry: Column) -> DataFrame:
    """Rows of one source in a common shape; values of smaller ``place`` go before others."""
    day = F.trim(released)
    never = F.lit("0001-01-01").cast("timestamp_ntz")
    return rows.select(
        _value(film, "\\N").alias("id"),
        _value(title, "\\N", "n/a").alias("titulo"),
        F.year(F.when(day.rlike(DATE_OR_YEAR), day.try_cast("date"))).alias("ano"),
        votes.cast("bigint").alias("votos"),
        F.lit(source).alias("fonte"),
        F.struct(
            F.lit(rank).alias("source"),
            (F.lit("9999-12-31").cast("timestamp_ntz") - F.coalesce(seen.cast("timestamp_ntz"), never)).alias("age"),
            entry.cast("bigint").alias("entry"),
        ).alias("place"),
    )


def unified_films(lines: DataFrame, pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per film id of the CSV lines, the listing feed and the detail catalog.

    Title and year each come from the first source, in that order, that has one for the film.
    Within a source the newest value counts, in the catalog that of the smallest entry id;
    ties go to the smallest value. Votes are the largest readable count. A row without an id
    (null, blank or ``\\N``) is left out. All sources go through one aggregate by film, which
    combines the many lines of a hot film inside each task.
    """
    listed = pages.select("fetched_at", F.explode("results").alias("r")).select("fetched_at", "r.id", "r.title", "r.release_date", "r.numeroVotos")
    none = F.lit(None)
    sources = [
        _film_values("csv", 0, lines, "id", "tituloOriginal", "anoLancamento", try_long("numeroVotos"), path_date("source_path", strict=False), none),
        _film_values("feed", 1, listed, "id", "title", "release_date", try_long("numeroVotos"), F.col("fetched_at"), none),
        _film_values("catalogo", 2, catalog, "imdb_id", "title", "release_date", none, none, F.col("id")),
    ]
    first = lambda value: F.min(F.when(F.col(value).isNotNull(), F.struct("place", value, "fonte"))).alias(f"_{value}")
    films = reduce(DataFrame.unionByName, sources).filter(F.col("id").isNotNull())
    return films.groupBy("id").agg(first("titulo"), first("ano"), F.max("votos").alias("votos")).select(
        "id",
        "_titulo.titulo",
        F.col("_titulo.fonte").alias("titulo_fonte"),
        "_ano.ano",
        F.col("_ano.fonte").alias("ano_fonte"),
        "votos",
    )


def comparable_title(title: str) -> Column:
    """Title in Unicode NFC and lower case without outer spaces; null if nothing is left.

    Plain ASCII is in NFC already, so only other titles go through Python.
    """
    composed = F.coalesce(nfc(F.when(F.col(title).rlike(r"[^\x00-\x7F]"), F.col(title))), F.col(title))
    return F.nullif(F.lower(F.trim(composed)), F.lit(""))


def same_film_groups(catalog: DataFrame) -> DataFrame:
    """Catalog entries that are one film under several ids, with the smallest id and size of their group.

    Entries are linked by an equal ``imdb_id`` ('tt' and digits), or by equal titles (see
    ``comparable_title``) and release dates, directly or through others. Each entry is linked
    to the smallest one with its key only, so a key that very many entries share gives one
    link each, not all pairs. Entries linked to no other are left out.
    """
    entries = materialize(
        catalog.filter(F.col("id").isNotNull()).select(
            "id",
            F.when(F.col("imdb_id").rlike(r"^tt[0-9]+\z"), F.col("imdb_id")).alias("imdb_id"),
            comparable_title("title").alias("title"),
            iso_date("release_date").alias("released"),
        )
    )

    def links(*key: str) -> DataFrame:
        keyed = entries.select("id", *key).dropna()
        smallest = keyed.groupBy(*key).agg(F.min("id").alias("b"), F.max("id").alias("last")).filter("b < last")
        return keyed.join(smallest, list(key)).select(F.col("id").alias("a"), "b")

    found = materialize(connected_components(links("imdb_id").unionByName(links("title", "released"))))
    sizes = found.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("entradas"))
    others = found.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("grupo"), "entradas")
    return others.unionByName(sizes.select(F.col("component").alias("id"), F.col("component").alias("grupo"), "entradas"))


def run_unified_films(spark: SparkSession, root: str) -> DataFrame:
    return unified_films(*(read_named(spark, root, t) for t in ("movies_raw", "feed_pages", "movie_details")))


def run_same_film_groups(spark: SparkSession, root: str) -> DataFrame:
    return same_film_groups(read_named(spark, root, "movie_details"))

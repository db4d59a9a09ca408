"""Conformed films brought up to date load by load, with what each load added or changed.

Two small tables are kept, both partitioned by load date ``dt``. ``lines`` holds the best
line of each film on that date. ``changes`` holds the films that are new or differ after that
date; the last change of each film is its conformed row, so this table is the conformed film
table as of every date. A load reads its own raw lines and these two tables only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.paths import path_date
from lakeworks.operators.aggregates import pick_one
from lakeworks.plans.films import GENRE, complete_films, trusted_films
from lakeworks.session import read_named, run_dir
from lakeworks.sources.sinks import write_dated

KEYS = ["id", "ano_lancamento_int"]
BEST_FIRST = [("numero_votos", False), ("nota_media", False), ("titulo_original", True)]
FILM_COLUMNS = [*KEYS, "titulo_original", "nota_media", "numero_votos"]
FILM_SCHEMA = "id string, ano_lancamento_int int, titulo_original string, nota_media double, numero_votos bigint"
CHANGE_SCHEMA = f"{FILM_SCHEMA}, acao string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, dt date").parquet(path)


def _write(rows: DataFrame, dates: DataFrame, path: str) -> None:
    """Replace the partitions of ``dates``. Each gets a row without a film, so that one left empty is replaced too."""
    write_dated(rows.unionByName(dates, allowMissingColumns=True), path)


def load_film_changes(raw: DataFrame, store: str, genre: str = GENRE) -> None:
    """Take the raw film lines of one or more load dates into the tables under ``store``.

    ``raw`` holds all lines of its dates; lines without an id are left out. Repeating a load changes nothing, and a date that
    comes late or is corrected also mends the changes of the dates after it, from their stored
    best lines. A load that broke off is completed by running it again.
    """
    spark = raw.sparkSession
    lines_path, changes_path = f"{store}/lines", f"{store}/changes"
    loaded = raw.select(path_date("source_path").alias("dt")).distinct()
    start = loaded.agg(F.min("dt")).first()[0]
    if start is None:
        return
    films = complete_films(trusted_films(raw, genre), "dt")
    _write(pick_one(films, ["dt", *KEYS], BEST_FIRST), loaded, lines_path)

    stored = _read(spark, lines_path, FILM_SCHEMA).filter(F.col("dt") >= F.lit(start))
    new = stored.filter(F.col("id").isNotNull())
    # Appending no rows makes the table on the first load, and leaves it as it is on others.
    spark.createDataFrame([], f"{CHANGE_SCHEMA}, dt date").write.mode("append").partitionBy("dt").parquet(changes_path)
    earlier = film_changes(spark, store).filter(F.col("dt") < F.lit(start)).join(new.select(*KEYS).distinct(), KEYS, "left_semi")
    before = pick_one(earlier, KEYS, BEST_FIRST, FILM_COLUMNS)
    rows = new.withColumn("loaded", F.lit(True)).unionByName(before.withColumn("loaded", F.lit(False)), allowMissingColumns=True)

    by_date = Window.partitionBy(*KEYS).orderBy(F.col("dt").asc_nulls_first())
    votes_down = F.bitwise_not("numero_votos")
    rating_down = F.when(F.isnan("nota_media"), float("-inf")).otherwise(-F.col("nota_media"))
    line = F.struct(votes_down.alias("v"), rating_down.alias("r"), "titulo_original", "nota_media", "numero_votos")
    best = rows.select(*KEYS, "dt", "loaded", F.min(line).over(by_date).alias("best"))
    changed = best.withColumn("was", F.lag("best").over(by_date)).filter(F.col("loaded") & ~F.col("best").eqNullSafe(F.col("was")))
    action = F.when(F.col("was").isNull(), "novo").otherwise("alterado").alias("acao")
    changes = changed.select("dt", *KEYS, action, "best.titulo_original", "best.nota_media", "best.numero_votos")
    _write(changes, stored.select("dt").distinct(), changes_path)


def film_changes(spark: SparkSession, store: str) -> DataFrame:
    """Films that each load date added ('novo') or changed ('alterado'), with their state after it."""
    rows = _read(spark, f"{store}/changes", CHANGE_SCHEMA)
    return rows.filter(F.col("id").isNotNull()).select("dt", *KEYS, "acao", "titulo_original", "nota_media", "numero_votos")


def films_as_of(spark: SparkSession, store: str, day: str | None = None) -> DataFrame:
    """The conformed films after all loads, or after those up to ``day``."""
    rows = film_changes(spark, store)
    return pick_one(rows if day is None else rows.filter(F.col("dt") <= F.lit(day).cast("date")), KEYS, BEST_FIRST, FILM_COLUMNS)


def run_film_changes_by_load(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Load the table ``movies_raw``: its older dates at once, then the newest as a load of its own."""
    store = f"{lake or run_dir(spark, 'film_changes')}/refined/film_history"
    raw = read_named(spark, root, "movies_raw")
    day = path_date("source_path")
    newest = F.lit(raw.agg(F.max(day)).first()[0])
    load_film_changes(raw.filter(day < newest), store)
    load_film_changes(raw.filter(day == newest), store)
    return film_changes(spark, store)

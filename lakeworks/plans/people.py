"""Distinct people credited in each load and in all loads so far, from stored sketches.

Each load date keeps one small HyperLogLog sketch of its names. Sketches can be merged, so a
new load reads its own lines only, and totals over all dates come from the sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.paths import path_date
from lakeworks.plans.raw_zone import MISSING_NAME
from lakeworks.session import read_named, run_dir

#: A sketch has 2**12 registers (about 4 kB); its estimates are off by 1.6% on average.
REGISTERS_LOG2 = 12


def store_name_sketches(raw: DataFrame, path: str) -> None:
    """Write one sketch per load date of the film lines ``raw``, replacing those that are stored already.

    ``raw`` holds all lines of its load dates; other dates stay as they are. A line whose
    path has no date fails the job.
    """
    name = F.when(F.col("nomeArtista") != MISSING_NAME, F.col("nomeArtista"))
    per_date = raw.groupBy(path_date("source_path").alias("load_date")).agg(
        F.hll_sketch_agg(name, REGISTERS_LOG2).alias("names")
    )
    per_date.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(path)


def people_seen(sketches: DataFrame) -> DataFrame:
    """Estimated people per load date, and on it and all earlier dates together."""
    # One row per load date, so a single ordered pass is small.
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.select(
        "load_date",
        F.hll_sketch_estimate("names").cast("double").alias("pessoas"),
        F.hll_sketch_estimate(F.hll_union_agg("names").over(so_far)).cast("double").alias("pessoas_acumuladas"),
    )


def read_name_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("names binary, load_date date").parquet(path)


def run_persons_seen_by_load(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the sketches of the table ``movies_raw`` under ``path`` and count people from them."""
    path = path or f"{run_dir(spark, 'persons_seen_by_load')}/names"
    store_name_sketches(read_named(spark, root, "movies_raw"), path)
    return people_seen(read_name_sketches(spark, path))

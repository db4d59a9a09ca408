"""Continuous trusted load of landed raw film lines.

A file stream over the raw zone picks up newly landed files; each line is
typed exactly as in the batch trusted load and written to a Parquet file sink
partitioned by load date. The sink's commit log and the checkpoint make the
load exactly-once: a restart resumes after the last committed batch, losing
and repeating no line. Batches are cut by size, so that many small dated files
do not each pay for planning, listing and committing a batch of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeworks.plans.films import GENRE, trusted_films
from lakeworks.plans.raw_zone import LANDED_SCHEMA, land_raw_movies
from lakeworks.session import read_named, run_dir
from lakeworks.sources.files import NULL_MARK_ON_READ

# Text that one batch takes at most: about 80 tasks at Spark's usual 128 MB.
BATCH_BYTES = 10 << 30


def landed_lines_stream(spark: SparkSession, raw_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw film lines landed under ``raw_root/movies/yyyy/MM/dd``.

    A batch takes up to ``files_per_batch`` files, or up to BATCH_BYTES if none is given.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("sep", "|")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARK_ON_READ)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**limit)
        .csv(f"{raw_root.rstrip('/')}/movies/*/*/*/")
    )


def start_trusted_stream(
    spark: SparkSession, raw_root: str, out: str, checkpoint: str, files_per_batch: int | None = None, genre: str = GENRE
) -> StreamingQuery:
    """Start the trusted load over everything landed so far (``availableNow``) and return the query."""
    typed = trusted_films(landed_lines_stream(spark, raw_root, files_per_batch), genre)
    return (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("dt")
        .trigger(availableNow=True)
        .start(out)
    )


def run_stream_trusted_movies(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Land the raw lines, stream them to the trusted zone, and return the trusted rows."""
    lake = lake or run_dir(spark, "stream_trusted_movies")
    land_raw_movies(read_named(spark, root, "movies_raw"), f"{lake}/raw/local/csv")
    query = start_trusted_stream(spark, f"{lake}/raw/local/csv", f"{lake}/trusted/filmes_csv", f"{lake}/_checkpoints/trusted")
    query.awaitTermination()
    return spark.read.parquet(f"{lake}/trusted/filmes_csv")

"""Writers for the lake zones.

Every writer is a single Spark write job and is safe to rerun: folders are
overwritten, dated tables replace only the dates being loaded, and the dated
raw zone publishes each staged date folder by a rename, or by a replacing
copy when the folder already exists.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeworks.session import run_dir


def write_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Overwrite one Parquet folder per named table; returns the folder of each."""
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def write_dated(df: DataFrame, path: str, partition: str = "dt") -> None:
    """Write Parquet partitioned by load date, replacing only the dates present in ``df``.

    A rebalance on the partition column comes first: adaptive execution then
    sizes the write tasks, splitting a large date over several tasks and
    merging small ones, so each date gets a few well-sized files instead of
    one small file from every input task.
    """
    (
        df.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, single_file: bool = False) -> None:
    """Export as delimited text with standard quoting; values keep their spaces.

    ``single_file`` is for small, bounded results such as a top-k export.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json_chunks(df: DataFrame, path: str, max_records: int = 100, mode: str = "overwrite") -> None:
    """UTF-8 JSON Lines files of at most ``max_records`` records each."""
    df.write.mode(mode).option("maxRecordsPerFile", max_records).option("encoding", "UTF-8").json(path)


def write_report_lines(df: DataFrame, path: str, template: str, cols: Sequence[str], order: Sequence) -> None:
    """Format each row as a sentence with a ``printf``-style template and write text lines."""
    lines = df.orderBy(*order).select(F.format_string(template, *[F.col(c) for c in cols]).alias("value"))
    lines.write.mode("overwrite").text(path)


def snapshot(df: DataFrame, root: str, stamp: str, sep: str = ",") -> str:
    """Gzip-compressed CSV copy of a table under ``root/<stamp>``; returns the folder."""
    path = f"{root.rstrip('/')}/{stamp}"
    (
        df.write.mode("overwrite")
        .option("compression", "gzip")
        .option("sep", sep)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder the caller created in this run (staging space), if it exists."""
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def publish_in_order(spark: SparkSession, staging: str, target: str, prefix: str) -> int:
    """Move the files of a sorted write into ``target``, so that a file stream takes them in that order.

    Names begin with ``prefix`` and the file's number. Modification times rise from file to
    file, and start after those of the files already there. Returns the number of files.
    """
    fs, base = _hadoop_fs(spark, staging)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = lambda folder: [st for st in fs.listStatus(folder) if st.isFile() and st.getPath().getName()[0] not in "_."]
    staged = sorted(files(base), key=lambda st: st.getPath().getName())
    after = max((st.getModificationTime() for st in [*staged, *files(new_path(target))]), default=0)
    for number, status in enumerate(staged):
        source, moved = status.getPath(), new_path(f"{target}/{prefix}-{number:08d}-{status.getPath().getName()}")
        fs.setTimes(source, after + number + 1, -1)
        if not fs.rename(source, moved):
            raise OSError(f"could not move {source.toString()} to {moved.toString()}")
    return len(staged)


def publish_partitions(
    spark: SparkSession,
    staging: str,
    target_of: Callable[[str], str],
    fmt: str,
    schema: StructType,
    options: Mapping[str, object],
    parallel: int = 8,
) -> list[str]:
    """Move each partition folder of a staged write (``col=value``) to its own target folder.

    A target that does not exist yet receives the staged folder by a rename,
    a metadata operation. An existing target is replaced by a Spark overwrite
    with a copy of the staged rows, so a rerun replaces rather than appends.
    Copies run side by side. Only the staging folder, made by the caller in
    this run, is removed afterwards. Returns the targets.
    """
    fs, base = _hadoop_fs(spark, staging)
    parts = sorted(st.getPath().getName() for st in fs.listStatus(base) if st.isDirectory())
    jvm = spark.sparkContext._jvm

    def publish(part: str) -> str:
        target = target_of(part.split("=", 1)[1])
        target_path = jvm.org.apache.hadoop.fs.Path(target)
        source_path = jvm.org.apache.hadoop.fs.Path(f"{staging}/{part}")
        if not fs.exists(target_path):
            fs.mkdirs(target_path.getParent())
            if fs.rename(source_path, target_path):
                return target
        staged = spark.read.format(fmt).options(**_read_options(fmt, options)).schema(schema).load(f"{staging}/{part}")
        staged.write.mode("overwrite").options(**options).format(fmt).save(target)
        return target

    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(parts)))) as pool:
            return list(pool.map(publish, parts))
    finally:
        fs.delete(base, True)


def land_raw(
    df: DataFrame,
    root: str,
    dataset: str,
    date_col: str,
    fmt: str = "csv",
    options: Mapping[str, object] | None = None,
    max_records: int | None = None,
    parallel_dates: int = 8,
) -> list[str]:
    """Land rows in the raw zone under ``root/dataset/yyyy/MM/dd/`` by their date.

    One job writes all rows in ``fmt``, partitioned by date, to a staging
    folder of this run; each date's folder is then published under its dated
    path (moved when new, replaced when it exists, see
    ``publish_partitions``). A rerun replaces, never appends. Returns the
    dated folders written.
    """
    spark = df.sparkSession
    staging = run_dir(spark, "land")
    opts = dict(options or {})
    if max_records:
        opts["maxRecordsPerFile"] = max_records
    keyed = df.withColumn("_day", F.date_format(F.col(date_col), "yyyy-MM-dd")).drop(date_col)
    # Rebalanced on the date first, so each date is staged as a few sized files
    # rather than one small file from every input task.
    keyed.hint("rebalance", "_day").write.mode("overwrite").options(**opts).partitionBy("_day").format(fmt).save(staging)
    root_dir = f"{root.rstrip('/')}/{dataset}"
    return publish_partitions(
        spark, staging, lambda day: f"{root_dir}/{day.replace('-', '/')}", fmt, keyed.drop("_day").schema, opts,
        parallel_dates,
    )


def _read_options(fmt: str, opts: Mapping[str, object]) -> dict:
    """Options that read back exactly what ``fmt`` was written with ``opts``."""
    if fmt != "csv":
        return {}
    from lakeworks.sources.files import NULL_MARK_ON_READ

    keep = {k: v for k, v in opts.items() if k in ("sep", "header", "quote", "escape")}
    keep.update(
        {
            "multiLine": True,
            "nullValue": NULL_MARK_ON_READ,
            "emptyValue": "",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
    )
    return keep

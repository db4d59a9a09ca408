"""Session helpers: shared working folders and table loading.

Jobs that write intermediate tables or streaming checkpoints put them under the
shared folder that the cluster names in ``spark.checkpoint.dir``. The setting is
read from the running session; nothing here invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    ``spark.checkpoint.dir`` is used when set, or else the checkpoint folder already
    given to the SparkContext. Without either there is no folder that all executors
    are known to share, so this raises an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it from there.

    Used where one intermediate table feeds several outputs: it is computed
    once, and its lineage is cut, so a lost executor costs a re-read of the
    files rather than a recomputation from the raw inputs. Later reads prune
    columns and push filters into the files.
    """
    spark = df.sparkSession
    path = run_dir(spark, "intermediate")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/lakeworks/{job}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of one named Parquet table under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))

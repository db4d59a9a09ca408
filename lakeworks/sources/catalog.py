"""Catalog tables and SQL over named frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = True) -> DataFrame:
    """Register a Parquet folder as a named table and make its existing partitions visible.

    The table is external: dropping it leaves the files. Partitions written
    before registration are recovered from the folder layout, so a query by
    name returns the same rows as reading the folder. An external table of that
    name is replaced; a managed one holds its own files, so it is an error.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; dropping it would delete its files")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over frames exposed as temporary views under the given names."""
    for view, df in frames.items():
        df.createOrReplaceTempView(view)
    return spark.sql(query)

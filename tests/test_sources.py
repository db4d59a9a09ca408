"""Readers and writers: round trips through fresh folders, including odd values."""

from __future__ import annotations

import functools
import glob
import gzip
import json
import math
import os
import pytest
from lakeworks.sources.catalog import sql_over


def _count_lines(path):
    return [sum(1 for _ in open(f)) for f in glob.glob(os.path.join(path, "*.json"))]


def test_sql_over_named_frames(spark):
    df = spark.createDataFrame([(1999,), (2000,), (2001,)], "ano int")
    strict = sql_over(spark, "SELECT count(*) AS n FROM pessoas WHERE ano > 2000", pessoas=df).first().n
    inclusive = df.filter("ano >= 2000").count()
    assert (strict, inclusive) == (1, 2)


def fetch_from_files(folder, page, params):
    """A feed backed by page files instead of a network service."""
    with open(os.path.join(folder, f"{page}.json"), encoding="utf-8") as fh:
        return json.load(fh)


def test_publish_moves_new_folders_and_replaces_existing(spark, tmp_path):
    from lakeworks.sources.sinks import publish_partitions

    schema = "v long"
    target = str(tmp_path / "zone")

    def stage(values, name):
        path = str(tmp_path / name)
        spark.createDataFrame([(v, d) for v, d in values], "v long, d string").write.partitionBy("d").parquet(path)
        return path

    first = publish_partitions(spark, stage([(1, "a"), (2, "b")], "s1"), lambda d: f"{target}/{d}", "parquet", schema, {})
    assert sorted(os.path.basename(t) for t in first) == ["a", "b"]
    assert not os.path.exists(tmp_path / "s1")
    publish_partitions(spark, stage([(3, "b")], "s2"), lambda d: f"{target}/{d}", "parquet", schema, {})
    assert [r.v for r in spark.read.schema(schema).parquet(f"{target}/a").collect()] == [1]
    assert [r.v for r in spark.read.schema(schema).parquet(f"{target}/b").collect()] == [3]


def test_register_table_keeps_a_managed_table(spark, tmp_path):
    from lakeworks.sources.catalog import register_table

    folder = str(tmp_path / "folder")
    spark.range(3).write.parquet(folder)
    spark.sql("DROP TABLE IF EXISTS kept_films")
    spark.range(5).write.saveAsTable("kept_films")
    with pytest.raises(ValueError, match="managed"):
        register_table(spark, "kept_films", folder, partitioned=False)
    assert spark.table("kept_films").count() == 5
    spark.sql("DROP TABLE kept_films")
    assert register_table(spark, "kept_films", folder, partitioned=False).count() == 3
    assert register_table(spark, "kept_films", folder, partitioned=False).count() == 3

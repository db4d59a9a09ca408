"""Feed listing and raw-line profiles against DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import  raw_lines, reports


def test_landing_twice_replaces_dated_folders(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    first = raw_lines.run_land_raw_movies(spark, sf0001, lake).count()
    again = raw_lines.run_land_raw_movies(spark, sf0001, lake).count()
    assert first == again == spark.read.parquet(f"{sf0001}/movies_raw.parquet").count()


def test_manifest_lists_every_landed_date(spark, sf0001, tmp_path):
    files = raw_lines.run_raw_file_manifest(spark, sf0001, str(tmp_path / "lake"))
    dates = {r[0] for r in files.select("load_date").distinct().collect()}
    raw_dates = {r[0] for r in raw_lines.run_raw_load_dates(spark, sf0001).select("load_date").collect()}
    assert dates == raw_dates
    assert files.filter(F.col("size") <= 0).count() == 0


def test_undated_path_fails_the_job(spark):
    # Made-up raw line whose path carries no load date.
    raw = spark.createDataFrame([("tt1", "raw/no-date/file.csv")], "id string, source_path string")
    with pytest.raises(Exception, match="no load date"):
        raw_lines.load_dates(raw).collect()


def test_null_film_ids_fail_the_load_whatever_is_read(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/movies_raw.parquet").withColumn("id", F.lit(None).cast("string"))
    quality = raw_lines.column_quality(lines)
    with pytest.raises(Exception, match="required column"):
        quality.count()
    with pytest.raises(Exception, match="required column"):
        quality.collect()


def test_students_with_null_grades_stay(spark):
    # Made-up grades: one student has none.
    grades = spark.createDataFrame([(1, 9.0), (1, None), (2, None)], "student long, grade double")
    got = {r.student: (r.best, r.media) for r in reports.best_n_mean(grades).collect()}
    assert got == {1: ([9.0], 3.0), 2: ([], 0.0)}


def test_words_of_text_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("a  b\r\nA b\n\n".encode())
    got = {r["word"]: r["count"] for r in reports.line_word_counts(spark, str(tmp_path)).collect()}
    assert got == {"a": 1, "": 2, "b": 2, "A": 1}

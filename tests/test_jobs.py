"""Job artifacts: extraction files and reports, sales run reports, exports."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from lakeworks.plans import catalog, reports
from lakeworks.session import read_named


def test_extraction_writes_small_json_files_and_reports(spark, sf001, tmp_path):
    raw_root = str(tmp_path / "raw")
    wanted, details = read_named(spark, sf001, "wanted_films"), read_named(spark, sf001, "movie_details")
    complete = catalog.extract_franchise_details(wanted, details, raw_root, "2024-06-30")
    files = glob.glob(os.path.join(raw_root, "2024", "06", "30", "*.json"))
    sizes = [sum(1 for _ in open(f, encoding="utf-8")) for f in files]
    assert sum(sizes) == complete.count() and max(sizes) <= 100
    misses = spark.read.parquet(os.path.join(raw_root, "_reports", "2024", "06", "30", "misses"))
    incomplete = spark.read.parquet(os.path.join(raw_root, "_reports", "2024", "06", "30", "incomplete"))
    assert misses.filter(F.col("matched_by") != "none").count() == 0
    assert incomplete.filter(F.size("missing") == 0).count() == 0
    resolved = catalog.resolve_wanted(wanted, details).filter(F.col("matched_by") != "none").count()
    assert complete.count() + incomplete.count() == resolved


def test_sales_runs_keep_previews_snapshots_and_every_report(spark, tmp_path):
    # Made-up sales: two yearly runs; the last sale by position is not the latest date.
    rows = [(i, q, d, int(d[:4])) for i, q, d in [(1, 2, "2023-01-05"), (2, 1, "2023-03-27"), (3, 4, "2023-01-31"), (7, 1, "2024-02-01")]]
    rows += [(100 + i, 1, "2024-05-01", 2024) for i in range(12)]
    sales = spark.createDataFrame(rows, "id long, quantidade long, data string, ano int").withColumn("data", F.to_date("data"))
    root = str(tmp_path / "sales")
    summary = {r.ano: r for r in reports.sales_run_report(sales, root, "20240506161607").collect()}
    assert str(summary[2023].last_date) == "2023-01-31" and summary[2023].total_quantidade == 7
    reports.sales_run_report(sales, root, "20240506161700")
    preview = spark.read.parquet(os.path.join(root, "reports", "20240506161607", "preview"))
    assert {r.ano: r[1] for r in preview.groupBy("ano").count().collect()} == {2023: 3, 2024: 9}
    assert glob.glob(os.path.join(root, "backup", "20240506", "*.csv.gz"))
    consolidated = spark.read.parquet(os.path.join(root, "consolidated_20240506161700"))
    assert consolidated.count() == 4 and consolidated.select("run_stamp").distinct().count() == 2


def test_grade_means_divide_by_three_and_round_half_up(spark):
    # Made-up grades: a student with two grades, one with a tie, one ending in 5.
    rows = [("a", 9.0), ("a", 6.0), ("b", 5.0), ("b", 5.0), ("b", 5.0), ("b", 1.0), ("c", 2.675), ("c", 2.675), ("c", 2.675)]
    out = {r.student: (r.best, r.media) for r in reports.best_n_mean(spark.createDataFrame(rows, "student string, grade double")).collect()}
    assert out == {"a": ([9.0, 6.0], 5.0), "b": ([5.0, 5.0, 5.0], 5.0), "c": ([2.675, 2.675, 2.675], 2.68)}


def test_book_exports(spark, tmp_path):
    books = spark.createDataFrame([(1, "L1", 7, 10.0, 3), (2, "L2", 8, 30.0, 3), (3, "L3", 7, 30.0, 4)], "CodLivro long, NomeLivro string, CodAutor long, Valor double, CodEditora long")
    authors = spark.createDataFrame([(7, "Autor 7"), (8, "Autor 8")], "CodAutor long, NomeAutor string")
    publishers = spark.createDataFrame([(3, "Brand#3"), (4, "Brand#4"), (5, "Brand#5")], "CodEditora long, NomeEditora string")
    top = reports.export_priciest_books(books, authors, publishers, str(tmp_path / "caros"), k=2)
    assert [r.CodLivro for r in top.collect()] == [2, 3]
    text = open(glob.glob(str(tmp_path / "caros" / "*.csv"))[0], encoding="utf-8").read().splitlines()
    assert text[0] == "CodLivro;NomeLivro;CodAutor;NomeAutor;Valor;CodEditora;NomeEditora" and len(text) == 3
    counts = reports.export_books_per_publisher(books, publishers, str(tmp_path / "editoras"))
    assert sorted(tuple(r) for r in counts.collect()) == [(3, "Brand#3", 2), (4, "Brand#4", 1)]

"""Lake jobs: writes, reruns, partition replacement, registration and approximate answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lakeworks.plans import films
from lakeworks.sources.sinks import write_dated


def test_refined_star_writes_four_tables_and_rerun_changes_nothing(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    first = sorted(tuple(r) for r in films.run_refined_film_star(spark, sf0001, lake).collect())
    again = sorted(tuple(r) for r in films.run_refined_film_star(spark, sf0001, lake).collect())
    assert first == again
    for name in films.STAR_TABLES:
        assert spark.read.parquet(f"{lake}/refined/{name}").count() > 0


def test_dated_write_replaces_only_loaded_dates(spark, tmp_path):
    path = str(tmp_path / "t")
    day1 = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "v int, dt string").withColumn("dt", F.col("dt").cast("date"))
    write_dated(day1, path)
    day2 = spark.createDataFrame([(3, "2024-01-02")], "v int, dt string").withColumn("dt", F.col("dt").cast("date"))
    write_dated(day2, path)
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 3]


def test_registered_table_sees_existing_partitions(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    out = films.run_register_lake_tables(spark, sf0001, lake)
    raw = spark.read.parquet(f"{sf0001}/movies_raw.parquet")
    assert out.agg(F.sum("linhas")).first()[0] == raw.filter(F.col("genero").contains("Romance")).count()
    by_name = sorted(tuple(r) for r in spark.table("fato_popularidade").collect())
    by_folder = sorted(tuple(r) for r in spark.read.parquet(f"{lake}/refined/fato_popularidade").collect())
    assert by_name == by_folder


def test_second_source_does_not_change_conformed(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/movies_raw.parquet")
    other = raw.select("id", F.lit("x").alias("genero"), F.lit(1).alias("numero_votos")).limit(50)
    plain = sorted(tuple(r) for r in films.conformed_from_raw(raw).collect())
    merged = sorted(tuple(r) for r in films.conformed_from_raw(raw, other=other).collect())
    assert plain == merged


def test_approx_distinct_people_within_ten_percent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/movies_raw.parquet")
    approx = {r[0]: r[1] for r in films.approx_distinct_people_by_year(raw).collect()}
    named = raw.filter(F.col("nomeArtista").isNotNull() & (F.col("nomeArtista") != "\\N"))
    exact = {
        r[0]: r[1]
        for r in named.select(F.year(F.trim("anoLancamento").try_cast("date")).alias("y"), "nomeArtista")
        .filter("y IS NOT NULL")
        .groupBy("y")
        .agg(F.count_distinct("nomeArtista"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[y] - exact[y]) <= 0.1 * exact[y] for y in exact)


def test_vote_quantiles_within_rank_tolerance(spark, sf001):
    conformed = films.run_conformed_romance_films(spark, sf001)
    gen = conformed.withColumn("g", films.film_generation("ano_lancamento_int"))
    votes = {}
    for r in gen.select("g", "numero_votos").collect():
        votes.setdefault(r.g, []).append(r.numero_votos)
    for row in films.vote_quantiles_by_generation(conformed).collect():
        values = sorted(votes[row.geracao])
        n = len(values)
        assert row.filmes == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - tol <= target <= hi + tol

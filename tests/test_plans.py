"""Physical plans: filters reach the scan, columns are pruned, hot paths stay in the JVM,
and top-k plans cut rows before they move."""

from __future__ import annotations

import pytest

from lakeworks.plans import apps, films, franchises, raw_lines, rentals
from lakeworks.session import read_named


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_genre_filter_and_projection_reach_the_scan(spark, sf0001):
    plan = films.run_conformed_romance_films(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(genero,Romance)" in plan
    assert "personagem" not in plan and "nomeArtista" not in plan


def test_trusted_load_prunes_and_pushes(spark, sf0001):
    df = films.trusted_films(read_named(spark, sf0001, "movies_raw"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(genero,Romance)" in plan and "tempoMinutos" not in plan


@pytest.mark.parametrize(
    "job",
    [
        films.run_fact_popularity,
        films.run_top_actors_by_year,
        films.run_generation_ranking,
        raw_lines.run_film_credit_counts,
        raw_lines.run_movies_raw_quality,
        apps.run_app_top_installs,
        franchises.run_franchise_kpis,
        rentals.run_rental_totals_by_seller,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = executed(job(spark, sf0001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_actors_limits_each_group_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in executed(films.run_top_actors_by_year(spark, sf0001))


def test_most_watched_is_a_distributed_top_k(spark, sf0001):
    plan = films.run_most_watched_romance(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_hot_film_is_combined_before_the_shuffle(spark, sf0001):
    plan = films.run_conformed_romance_films(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    raw = read_named(spark, sf0001, "movies_raw")
    a = sorted(tuple(r) for r in films.fact_popularity(films.conformed_from_raw(raw)).collect())
    b = sorted(tuple(r) for r in films.fact_popularity(films.conformed_from_raw(raw.repartition(17, "source_path"))).collect())
    assert a == b

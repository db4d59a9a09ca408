"""Film pipeline against DuckDB SQL, plus its edge cases on invented rows."""

from __future__ import annotations

import pytest

from lakeworks.plans import films, films_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (films.run_conformed_romance_films, films_sql.CONFORMED_FILMS_SQL),
    (films.run_dim_film, films_sql.DIM_FILM_SQL),
    (films.run_dim_generation, films_sql.DIM_GENERATION_SQL),
    (films.run_fact_popularity, films_sql.FACT_POPULARITY_SQL),
    (films.run_fact_period_popularity, films_sql.FACT_PERIOD_POPULARITY_SQL),
    (films.run_most_watched_romance, films_sql.MOST_WATCHED_SQL),
    (films.run_top_actors_by_year, films_sql.TOP_ACTORS_BY_YEAR_SQL),
    (films.run_films_with_year_mean, films_sql.FILMS_WITH_YEAR_MEAN_SQL),
    (films.run_best_and_worst_by_era, films_sql.BEST_AND_WORST_BY_ERA_SQL),
    (films.run_generation_ranking, films_sql.GENERATION_RANKING_SQL),
    (films.run_trusted_load_counts, films_sql.TRUSTED_LOAD_COUNTS_SQL),
    (films.run_trusted_movies, films_sql.TRUSTED_MOVIES_SQL),
    (films.run_register_lake_tables, films_sql.REGISTERED_ROWS_PER_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)

"""Franchise and detail-catalog queries against DuckDB SQL."""

from __future__ import annotations

import pytest

from lakeworks.plans import catalog, catalog_sql, franchises, franchises_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (franchises.run_franchise_leaders, franchises_sql.FRANCHISE_LEADERS_SQL),
    (franchises.run_franchise_kpis, franchises_sql.FRANCHISE_KPIS_SQL),
    (franchises.run_franchise_timeline, franchises_sql.FRANCHISE_TIMELINE_SQL),
    (franchises.run_budget_success_correlation, franchises_sql.BUDGET_CORRELATION_SQL),
    (franchises.run_synopsis_name_mentions, franchises_sql.SYNOPSIS_NAME_MENTIONS_SQL),
    (franchises.run_franchise_genre_counts, franchises_sql.FRANCHISE_GENRE_COUNTS_SQL),
    (franchises.run_trusted_franchise_details, franchises_sql.TRUSTED_FRANCHISE_DETAILS_SQL),
    (franchises.run_refined_franchise_films, franchises_sql.REFINED_FRANCHISE_FILMS_SQL),
    (catalog.run_wanted_film_resolution, catalog_sql.WANTED_FILM_RESOLUTION_SQL),
    (catalog.run_incomplete_detail_report, catalog_sql.INCOMPLETE_DETAIL_REPORT_SQL),
    (catalog.run_extract_franchise_details, catalog_sql.EXTRACT_FRANCHISE_DETAILS_SQL),
    (catalog.run_synopsis_word_count, catalog_sql.SYNOPSIS_WORD_COUNT_SQL),
    (catalog.run_catalog_sample, catalog_sql.CATALOG_SAMPLE_SQL),
    (catalog.run_title_fingerprints, catalog_sql.TITLE_FINGERPRINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)

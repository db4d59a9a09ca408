"""App-store profile against DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.plans import apps, apps_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (apps._clean, apps_sql.CLEAN_APPS_SQL),
    (apps.run_app_top_installs, apps_sql.APP_TOP_INSTALLS_SQL),
    (apps.run_app_category_shares, apps_sql.APP_CATEGORY_SHARES_SQL),
    (apps.run_app_dearest, apps_sql.APP_DEAREST_SQL),
    (apps.run_app_mature_count, apps_sql.APP_MATURE_COUNT_SQL),
    (apps.run_app_top_reviews, apps_sql.APP_TOP_REVIEWS_SQL),
    (apps.run_app_latest_updated, apps_sql.APP_LATEST_UPDATED_SQL),
    (apps.run_app_category_count, apps_sql.APP_CATEGORY_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_profile_writes_seven_summaries(spark, sf0001, tmp_path):
    out = str(tmp_path / "profile")
    clean = apps.run_app_store_profile(spark, sf0001, out)
    assert clean.count() > 0
    for name in ["top_installs", "category_shares", "dearest", "mature_count", "top_reviews", "latest_updated", "education_count"]:
        assert spark.read.parquet(f"{out}/{name}").count() > 0, name


def test_no_dearest_app_without_a_readable_price(spark, sf0001):
    listing = spark.read.parquet(f"{sf0001}/app_listings.parquet").withColumn("price", F.lit("Everyone"))
    assert apps.dearest(apps.clean_apps(listing)).count() == 0

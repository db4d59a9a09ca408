"""App-store listing profile: clean the listing, then seven summaries.

Cleaning is one ``distinct`` (exact repeats once) and a null filter; the four
parsed columns are typed with ``try_`` casts so junk values shifted into the
wrong column become null and drop out of sums, maxima and rankings while the
row itself still counts. Every summary is an aggregate with partial
aggregation, or a top-k planned as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.aggregates import frequencies, group_max, group_sum, pick_one
from lakeworks.operators.ranking import top_k
from lakeworks.session import materialize, read_named, run_dir
from lakeworks.sources.sinks import write_tables

TEXT_COLUMNS = ["app", "category", "rating", "reviews", "installs", "price", "content_rating", "last_updated"]
MONTH_DAY_YEAR = "MMMM d, yyyy"


def clean_apps(listing: DataFrame) -> DataFrame:
    """Distinct complete listing rows with installs, reviews, price and last update parsed."""
    complete = listing.select(*TEXT_COLUMNS).distinct().dropna(how="any").filter(F.col("rating") != "NaN")
    return complete.select(
        "app",
        "category",
        "rating",
        F.col("reviews").try_cast("bigint").alias("reviews"),
        F.translate("installs", ",+", "").try_cast("bigint").alias("installs"),
        F.translate("price", "$", "").try_cast("decimal(18,2)").alias("price"),
        "content_rating",
        F.try_to_date("last_updated", MONTH_DAY_YEAR).alias("last_updated"),
    )


def top_installs(clean: DataFrame, k: int = 5) -> DataFrame:
    totals = group_sum(clean, ["app"], "installs", "installs_total")
    return top_k(totals, k, [("installs_total", False), ("app", True)]).select(
        F.col("rank").cast("int"), "app", "installs_total"
    )


def category_shares(clean: DataFrame) -> DataFrame:
    return frequencies(clean, ["category"], share=True, count_as="rows")


def dearest(clean: DataFrame) -> DataFrame:
    priced = clean.filter(F.col("price").isNotNull())
    return pick_one(priced, [], [("price", False), ("app", True), ("reviews", False)], ["app", "category", "price"])


def content_rating_count(clean: DataFrame, rating: str = "Mature 17+") -> DataFrame:
    return clean.agg(F.count_if(F.col("content_rating") == rating).alias("n"))


def top_reviews(clean: DataFrame, k: int = 10) -> DataFrame:
    totals = group_sum(clean, ["app"], "reviews", "reviews_total")
    return top_k(totals, k, [("reviews_total", False), ("app", True)]).select(
        F.col("rank").cast("int"), "app", "reviews_total"
    )


def latest_updated(clean: DataFrame, k: int = 5) -> DataFrame:
    latest = group_max(clean, ["app"], "last_updated", "latest")
    return top_k(latest, k, [("latest", False), ("app", True)]).select(F.col("rank").cast("int"), "app", "latest")


def category_count(clean: DataFrame, category: str = "EDUCATION") -> DataFrame:
    return clean.agg(F.count_if(F.col("category") == category).alias("n"))


def app_store_profile(listing: DataFrame, root: str) -> DataFrame:
    """Clean the listing once (checkpointed to the shared folder), write the seven
    summaries under ``root`` and return the clean rows."""
    clean = materialize(clean_apps(listing))
    write_tables(
        {
            "top_installs": top_installs(clean),
            "category_shares": category_shares(clean),
            "dearest": dearest(clean),
            "mature_count": content_rating_count(clean),
            "top_reviews": top_reviews(clean),
            "latest_updated": latest_updated(clean),
            "education_count": category_count(clean),
        },
        root,
    )
    return clean


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_apps(read_named(spark, root, "app_listings"))


def run_app_store_profile(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    return app_store_profile(read_named(spark, root, "app_listings"), lake or run_dir(spark, "app_store_profile"))


def run_app_top_installs(spark: SparkSession, root: str) -> DataFrame:
    return top_installs(_clean(spark, root))


def run_app_category_shares(spark: SparkSession, root: str) -> DataFrame:
    return category_shares(_clean(spark, root))


def run_app_dearest(spark: SparkSession, root: str) -> DataFrame:
    return dearest(_clean(spark, root))


def run_app_mature_count(spark: SparkSession, root: str) -> DataFrame:
    return content_rating_count(_clean(spark, root))


def run_app_top_reviews(spark: SparkSession, root: str) -> DataFrame:
    return top_reviews(_clean(spark, root))


def run_app_latest_updated(spark: SparkSession, root: str) -> DataFrame:
    return latest_updated(_clean(spark, root))


def run_app_category_count(spark: SparkSession, root: str) -> DataFrame:
    return category_count(_clean(spark, root))

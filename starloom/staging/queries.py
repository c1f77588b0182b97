"""Staging jobs that run on a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import parallel_map
from starloom.model.feeds import FEEDS, PARTIES, SALES, Feed
from starloom.operators.frames import union_all
from starloom.sources.extracts import Extracts
from starloom.sources.store import Store
from starloom.staging import profiles
from starloom.staging.cleaning import get_valid_records, quarantine_rejects
from starloom.staging.strict import build_file_report, load_files_strictly


def sales_feed_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid sales records, cleaned and cast to their declared types."""
    return get_valid_records(_records(spark, folder, SALES), SALES)


def party_feed_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid customer, supplier and employee records, truncated to declared lengths."""
    return get_valid_records(_records(spark, folder, PARTIES), PARTIES)


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid records and return each failing field with its rejection reason."""
    with Store.fresh(spark, "quarantine").run() as run:
        field_errors = parallel_map(
            spark,
            lambda feed: quarantine_rejects(run, _records(spark, folder, feed), feed),
            FEEDS,
        )
    return union_all(field_errors)


def feed_truncations(spark: SparkSession, folder: str) -> DataFrame:
    """Report values that a load truncates to their declared length, and resulting collisions."""
    return union_all(
        profiles.find_truncations(_records(spark, folder, feed), feed) for feed in FEEDS
    )


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of both feeds: nulls, blanks, padding, distinct and top values."""
    return union_all(
        profiles.profile_columns(_records(spark, folder, feed), feed) for feed in FEEDS
    )


def sales_amount_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid sales records whose total differs from price times stock quantity."""
    return profiles.find_amount_mismatches(sales_feed_typed(spark, folder))


def sales_resent_records(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new and duplicate records in each sales file."""
    return profiles.count_duplicates_per_file(_records(spark, folder, SALES), SALES)


def approx_hot_feed_keys(
    spark: SparkSession, folder: str, share: float = 0.0075
) -> DataFrame:
    """Estimate the most frequent category, product and location names in the sales feed."""
    columns = ["category_name", "product_name", "inventory_location"]
    return profiles.estimate_frequent_values(
        _records(spark, folder, SALES), SALES, columns, share
    )


def sales_files_strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the sales files with no invalid records, and report on every file."""
    store = Store.fresh(spark, "strict-load")
    load_files_strictly(store, _records(spark, folder, SALES), SALES)
    return build_file_report(store.release(), SALES)


def _records(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return Extracts(spark, folder).read(feed.as_text)

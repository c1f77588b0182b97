"""Synthetic feed records for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model.feeds import Feed
from tests.support import make_df


def make_sales_record(
    product="Ink", day="1/3/2024", amount="25", shipped="1/4/2024", price="12.5"
) -> tuple:
    catalogue_fields = ("Paints", " Wet, mostly", product, None, price, "2")
    return (*catalogue_fields, "2", " A", day, amount, shipped, "Sent")


def make_party_record(name="Ada") -> tuple:
    customer_fields = (name, "Sample", f" {name}@example.org", None, "1 First St")
    return (
        *customer_fields,
        f"{name} Ltd",
        None,
        "Nowhere",
        name,
        "Test",
        "Clerk",
        None,
    )


def read_staged_records(
    spark: SparkSession, feed: Feed, **files: list[tuple]
) -> DataFrame:
    """Build a DataFrame of staged text from records keyed by file name."""
    rows = [
        (file_name, line_no, *row)
        for file_name, records in files.items()
        for line_no, row in enumerate(records, 2)
    ]
    return make_df(spark, feed.as_text, rows)

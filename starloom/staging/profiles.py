"""Profile a delivery before loading: column statistics, duplicates, truncations and mismatches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    left,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    trim,
    unhex,
    when,
    zeroifnull,
)

from starloom.functions.text import trimmed
from starloom.model.feeds import Feed
from starloom.operators.frames import create_small_df, union_all
from starloom.operators.sizes import get_shuffle_partitions
from starloom.staging.cleaning import clean_text

# A frequent-items sketch with n counters has a maximum error of 3.5 / n of the row count.
_SKETCH_COUNTERS = 4096


def profile_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Compute each column's null, blank, padded and distinct counts, maximum length and mode.

    All columns share one scan. Values are partially aggregated before the shuffle, so a heavily
    skewed value costs no more than any other.
    """
    raw = col("raw")
    value = col("value")
    rows = col("rows")
    value_counts = (
        records.unpivot([], feed.columns, "column_name", "raw")
        .groupBy("column_name", trimmed(raw).alias("value"))
        .agg(
            count("*").alias("rows"),
            count_if(raw.isNull()).alias("nulls"),
            count_if(raw.startswith(" ") | raw.endswith(" ")).alias("padded"),
        )
    )
    # Add zero-count rows so that every column gets a profile even when the feed is empty.
    zero_counts = [
        {"column_name": name, "rows": 0, "nulls": 0} for name in feed.columns
    ]
    placeholders = create_small_df(
        records.sparkSession, zero_counts, "column_name string, rows long, nulls long"
    )
    has_value = value.isNotNull()
    most_frequent = F.min(when(has_value, struct((-rows).alias("rarity"), value)))
    return (
        union_all([value_counts, placeholders])
        .groupBy(lit(feed.name).alias("feed"), "column_name")
        .agg(
            F.sum(rows).alias("row_count"),
            F.sum("nulls").alias("null_count"),
            F.sum(when(has_value, 0).otherwise(rows - col("nulls"))).alias(
                "blank_count"
            ),
            F.sum(when(has_value, col("padded")).otherwise(0)).alias("padded_count"),
            count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )


def find_truncations(records: DataFrame, feed: Feed) -> DataFrame:
    """Find stored values produced by truncation. ``source_values`` above 1 means a collision."""
    bounded_fields = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.length).alias("allowed"),
            trim(field.name).alias("value"),
        )
        for field in feed.fields
        if field.length
    ]
    length = F.length("value")
    max_length = col("allowed")
    return (
        records.select(inline(array(bounded_fields)))
        .where(length >= max_length)
        .groupBy("column_name", "allowed", "value")
        .count()
        .groupBy(
            lit(feed.name).alias("feed"),
            "column_name",
            left("value", max_length).alias("stored_value"),
        )
        .agg(
            F.sum(when(length > max_length, col("count"))).alias("cut_rows"),
            F.max(length).alias("longest"),
            count("*").alias("source_values"),
        )
        .where(col("cut_rows") > 0)
    )


def count_duplicates_per_file(records: DataFrame, feed: Feed) -> DataFrame:
    """Count each file's new records, duplicates within it, and records seen in an earlier file.

    Records are compared by a SHA-256 digest of their trimmed fields and those fields' lengths, so
    that only 32 bytes per record are shuffled instead of the full text.
    """
    hash_input = concat_ws(",", *map(octet_length, feed.columns), *feed.columns)
    first_seen_counts = (
        records.fillna("", feed.columns)
        .withColumns({name: trim(name) for name in feed.columns})
        .groupBy(unhex(sha2(hash_input, 256)).alias("record"), "file_name")
        .count()
        .groupBy("record")
        .agg(F.min(struct("file_name", "count")).alias("first"))
        .groupBy("first.file_name")
        .agg(count("*").alias("originals"), F.sum("first.count").alias("with_repeats"))
    )
    row_counts = records.groupBy("file_name").agg(count("*").alias("row_count"))
    new_rows = zeroifnull("originals")
    new_with_duplicates = zeroifnull("with_repeats")
    return row_counts.join(first_seen_counts, "file_name", "left").select(
        "file_name",
        "row_count",
        new_rows.alias("new_rows"),
        (new_with_duplicates - new_rows).alias("repeated_in_file"),
        (col("row_count") - new_with_duplicates).alias("seen_before"),
        (new_rows == 0).alias("fully_resent"),
    )


def find_amount_mismatches(sales: DataFrame) -> DataFrame:
    """Return the typed sales records whose total differs from price times stock quantity."""
    expected = (col("product_price") * col("product_stock_quantity")).cast(
        "decimal(22,2)"
    )
    return sales.where(col("order_total_amount") != expected).select(
        "file_name",
        "line_no",
        "product_name",
        "order_total_amount",
        expected.alias("expected"),
        (col("order_total_amount") - expected)
        .cast("decimal(22,2)")
        .alias("difference"),
    )


def estimate_frequent_values(
    records: DataFrame, feed: Feed, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return the cleaned values estimated to occur in at least ``min_fraction`` of the records.

    Each task builds a fixed-size frequent-items sketch, and only the sketches are shuffled. They
    are merged in two stages, so that no single task receives them all. The estimation error is
    below 0.1% of the record count.
    """
    counters = lit(_SKETCH_COUNTERS)

    def build_sketch_exprs(func_name: str) -> list:
        return [
            call_function(func_name, col(name), counters).alias(name)
            for name in columns
        ]

    bucket = spark_partition_id() % get_shuffle_partitions(records.sparkSession)
    return (
        records.select(
            bucket.alias("lane"), *[clean_text(feed.field(name)) for name in columns]
        )
        .groupBy("lane")
        .agg(count("*").alias("rows"), *build_sketch_exprs("approx_top_k_accumulate"))
        .groupBy(lit(feed.name))
        .agg(F.sum("rows").alias("rows"), *build_sketch_exprs("approx_top_k_combine"))
        .select("rows", *build_sketch_exprs("approx_top_k_estimate"))
        .unpivot("rows", list(columns), "column_name", "frequent")
        .select("rows", "column_name", inline("frequent"))
        .where(col("item").isNotNull() & (col("count") >= min_fraction * col("rows")))
        .selectExpr("column_name", "item AS key_value", "count AS estimated_rows")
    )

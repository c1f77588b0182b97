"""Point-in-time lookups on the product dimension.

A version is valid from its start (inclusive) to its end (exclusive); a null date is unbounded.
When versions overlap, the latest start takes precedence, with ties going to the highest SCD id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, unix_date

from starloom.functions.dates import ceil_to_epoch_day
from starloom.operators.picking import get_last_per_key
from starloom.operators.spans import range_join, resolve_overlaps
from starloom.scratch import materialize

_PRECEDENCE_COLUMNS = ("start_date", "product_scd_id")

# Sentinel epoch day beyond any real date, used for unbounded intervals.
_UNBOUNDED_DAY = 2**31 - 1


def catalog_as_of(versions: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the version of each product that was valid at each timestamp."""
    output_columns = (
        "product_scd_id",
        "product_name",
        "category_id",
        "supplier_id",
        "price",
    )
    as_of = col("as_of")
    start = col("start_date")
    end = col("end_date")
    valid_versions = (
        versions.withColumn("as_of", explode(array(*map(lit, timestamps))))
        .where((start.isNull() | (start <= as_of)) & (end.isNull() | (end > as_of)))
        .select("as_of", "product_id", "start_date", *output_columns)
    )
    return get_last_per_key(
        valid_versions, ["as_of", "product_id"], _PRECEDENCE_COLUMNS
    ).drop("start_date")


def daily_validity_intervals(versions: DataFrame, *columns: str) -> DataFrame:
    """Return each version's validity intervals at day grain, with its id and the given columns.

    Validity is evaluated at 00:00 UTC. An interval runs from ``first_day`` (inclusive) to
    ``end_day`` (exclusive), both in epoch days. A product's intervals never overlap.
    """
    intervals = versions.select(
        "product_id",
        coalesce(ceil_to_epoch_day("start_date"), lit(-_UNBOUNDED_DAY)).alias(
            "first_day"
        ),
        coalesce(ceil_to_epoch_day("end_date"), lit(_UNBOUNDED_DAY)).alias("end_day"),
        struct(*_PRECEDENCE_COLUMNS, *columns).alias("value"),
    )
    resolved = resolve_overlaps(intervals, "product_id").select("*", "value.*")
    return materialize(resolved.drop("value", "start_date"), "version-spans")


def join_validity_intervals(
    orders: DataFrame, intervals: DataFrame, how: str
) -> DataFrame:
    """Range join each order by date to at most one interval of :func:`daily_validity_intervals`."""
    return range_join(orders, intervals, "product_id", unix_date("order_date"), how)


def with_list_price(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the ``product_scd_id`` and ``list_price`` valid at 00:00 UTC on the order date.

    Overlapping versions are resolved first, so the much larger orders table needs only a single
    join, with no fan-out and no aggregation afterwards.
    """
    priced_orders = join_validity_intervals(
        orders, daily_validity_intervals(versions, "price"), "left"
    )
    return priced_orders.select(
        *orders.columns, "product_scd_id", col("price").alias("list_price")
    )

"""Match the order and shipment streams to track orders that have not shipped on time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from starloom.model.table import Field, Table
from starloom.operators.frames import union_all
from starloom.operators.joins import prune_by_key_range
from starloom.sources.store import Run, Store
from starloom.streaming.batches import start_streaming_load

DAYS_TO_SHIP = 7

# Orders with no on-time shipment yet. Consumers must compare due_date with the current date.
OVERDUE_ORDERS = Table(
    "overdue_orders",
    (
        Field("order_id", "bigint", required=True),
        Field("customer_id", "bigint", required=True),
        Field("order_date", "date", required=True),
        Field("due_date", "date", required=True),
    ),
)

# Shipment dates are retained to match orders that arrive after their shipments.
SHIPMENT_DAYS = Table(
    "shipment_days",
    (
        Field("order_id", "bigint", required=True),
        Field("shipment_date", "date", required=True),
    ),
)


def track_overdue_orders(
    orders: DataFrame, shipments: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Track each order until it has a shipment dated between its order and due dates, inclusive.

    The shipment is matched whether it arrives before the order or at any time after.
    """
    return start_streaming_load(
        union_all([orders, shipments]),
        store,
        OVERDUE_ORDERS.name,
        _update_overdue_orders,
        interval,
    )


def _update_overdue_orders(run: Run, batch: DataFrame) -> None:
    new_shipments = run.append(
        SHIPMENT_DAYS, batch.select(SHIPMENT_DAYS.columns).dropna().distinct()
    )
    new_orders = (
        batch.where(isnotnull("order_date"))
        .withColumn("due_date", date_add("order_date", DAYS_TO_SHIP))
        .select(OVERDUE_ORDERS.columns)
    )
    pending_orders = _filter_not_shipped_on_time(
        new_orders, prune_by_key_range(run.read(SHIPMENT_DAYS), new_orders, "order_id")
    )
    run.rewrite(
        OVERDUE_ORDERS,
        new_shipments.select("order_id"),
        lambda existing: _filter_not_shipped_on_time(
            existing, new_shipments
        ).unionByName(pending_orders),
    )


def _filter_not_shipped_on_time(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    shipped_on_time = expr(
        "order_id = shipped_id AND shipment_date BETWEEN order_date AND due_date"
    )
    return orders.join(
        shipments.withColumnRenamed("order_id", "shipped_id"),
        shipped_on_time,
        "left_anti",
    )

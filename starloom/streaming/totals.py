"""Running aggregates that stay correct when rows arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.money import sum_money
from starloom.model.table import MONEY, MONEY_TOTAL, Field, Table, text
from starloom.reports.sales import with_category
from starloom.sources.store import Run, Store
from starloom.streaming.batches import merge_aggregates, start_streaming_load

DAILY_REVENUE = Table(
    "daily_revenue",
    (
        Field("order_date", "date", required=True),
        Field("category_id", "bigint"),
        Field("order_count", "bigint", required=True),
        Field("revenue", MONEY_TOTAL, required=True),
        Field("largest_amount", MONEY, required=True),
    ),
)

SHIPMENT_STATUS = Table(
    "shipment_status",
    (
        Field("order_id", "bigint", required=True),
        Field("shipment_id", "bigint", required=True),
        text("status", required=True),
        Field("shipment_date", "date"),
        Field("shipment_count", "bigint", required=True),
    ),
)


def track_daily_revenue(
    orders: DataFrame, products: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain revenue per day and category. A backdated order updates its order date's totals.

    Orders for unknown products are grouped under a null category.
    """

    def load_batch(run: Run, batch: DataFrame) -> None:
        order_metrics = with_category(batch, products, "left").selectExpr(
            "order_date",
            "category_id",
            "1 AS order_count",
            "total_amount AS revenue",
            "total_amount AS largest_amount",
        )
        merge_aggregates(run, DAILY_REVENUE, order_metrics, _aggregate_daily_revenue)

    return start_streaming_load(orders, store, DAILY_REVENUE.name, load_batch, interval)


def track_shipment_status(
    shipments: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain each order's latest shipment (by ``shipment_id``) and shipment count."""

    def load_batch(run: Run, batch: DataFrame) -> None:
        merge_aggregates(
            run,
            SHIPMENT_STATUS,
            batch.withColumn("shipment_count", lit(1)),
            _aggregate_shipment_status,
        )

    return start_streaming_load(
        shipments, store, SHIPMENT_STATUS.name, load_batch, interval
    )


def _aggregate_daily_revenue(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_date", "category_id").agg(
        F.sum("order_count").alias("order_count"),
        sum_money("revenue").alias("revenue"),
        F.max("largest_amount").alias("largest_amount"),
    )


def _aggregate_shipment_status(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        F.max("shipment_id").alias("shipment_id"),
        *[
            max_by(name, "shipment_id").alias(name)
            for name in ("status", "shipment_date")
        ],
        F.sum("shipment_count").alias("shipment_count"),
    )

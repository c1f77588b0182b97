"""Ingest sales files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.concurrency import run_in_parallel
from starloom.model.feeds import SALES
from starloom.model.table import MONEY, Field, Table, text
from starloom.operators.joins import null_safe_anti_join, prune_by_key_range
from starloom.sources.csv import Delivery, read_file_stream
from starloom.sources.store import Run, Store
from starloom.staging.cleaning import stage_records
from starloom.streaming.batches import start_streaming_load

# first_file is the file in which the order first appeared.
FEED_ORDERS = Table(
    "feed_orders",
    (
        text("product_name", 64, required=True),
        Field("order_date", "date", required=True),
        Field("total_amount", MONEY, required=True),
        text("first_file", required=True),
    ),
)

_ORDER_KEY = ["product_name", "order_date", "total_amount"]


def ingest_sales(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest a sales stream, quarantining invalid records and deduplicating orders."""
    return start_streaming_load(
        records, store, FEED_ORDERS.name, _ingest_sales_batch, interval
    )


def ingest_sales_files(
    path: str, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest CSV files landing at ``path`` like :func:`ingest_sales`, using the batch parser."""

    def load_batch(run: Run, files: DataFrame) -> None:
        _ingest_sales_batch(run, Delivery(files).read(SALES.columns))

    return start_streaming_load(
        read_file_stream(store.spark, path),
        store,
        FEED_ORDERS.name,
        load_batch,
        interval,
    )


def _ingest_sales_batch(run: Run, batch: DataFrame) -> None:
    staged = stage_records(
        batch, SALES, without=["category_description", "product_description"]
    )
    orders = (
        staged.accepted.withColumnRenamed("order_total_amount", "total_amount")
        .groupBy(_ORDER_KEY)
        .agg(F.min("file_name").alias("first_file"))
    )
    existing_orders = prune_by_key_range(
        run.read(FEED_ORDERS), staged.accepted, "order_date"
    )
    run_in_parallel(
        run.spark,
        lambda: run.append(
            FEED_ORDERS, null_safe_anti_join(orders, existing_orders, _ORDER_KEY)
        ),
        lambda: run.append(SALES.rejects, staged.rejected),
    )

"""Load new shop orders into the fact table continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from starloom.concurrency import run_in_parallel
from starloom.model import shop
from starloom.model.star import FACT_ORDERS
from starloom.model.table import Table, text
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.operators.picking import get_last_per_key
from starloom.plans.key_maps import with_warehouse_keys
from starloom.plans.top_up import append_facts, new_facts
from starloom.quality.gate import checked_run
from starloom.scratch import materialize
from starloom.sources.store import Release, Run, Store
from starloom.streaming.batches import start_streaming_load

# Source orders awaiting retry after a failed key lookup. reason is 'no_customer' or 'no_product'.
PARKED_ORDERS = Table(
    "parked_orders", (*shop.ORDERS.fields, text("reason", required=True))
)


def load_order_facts(
    orders: DataFrame,
    customer_keys: DataFrame,
    product_keys: DataFrame,
    warehouse: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each order to the fact table, or park it if its customer or product key is unmapped.

    Orders are deduplicated both within and across batches.
    """

    def load_batch(run: Run, batch: DataFrame) -> None:
        deduplicated = get_last_per_key(batch, ["order_id"], shop.ORDERS.attributes)
        _load_or_park_orders(run, deduplicated, (customer_keys, product_keys))

    return start_streaming_load(
        orders, warehouse, FACT_ORDERS.name, load_batch, interval
    )


def retry_parked(
    warehouse: Store, customer_keys: DataFrame, product_keys: DataFrame
) -> None:
    """Move parked orders to the fact table if their customer and product keys now resolve."""
    with checked_run(warehouse) as run:
        parked = run.read(PARKED_ORDERS).drop("reason")
        if not parked.isEmpty():
            _load_or_park_orders(run, parked, (customer_keys, product_keys))


def order_outcomes(warehouse: Release, customers: DataFrame) -> DataFrame:
    """Return each order's outcome: its fact row and customer email, or the reason it is parked."""
    facts = warehouse.read(FACT_ORDERS).withColumn("outcome", lit("loaded"))
    facts_with_email = lookup(
        facts, customers.select("customer_id", "email"), "customer_id"
    )
    parked = warehouse.read(PARKED_ORDERS).selectExpr(
        "order_id AS src_order_id", "reason AS outcome", "order_date", "total_amount"
    )
    return union_all([facts_with_email, parked]).select(
        "src_order_id",
        "outcome",
        "load_run",
        "order_id",
        "email",
        "product_scd_id",
        "order_date",
        "total_amount",
    )


def _load_or_park_orders(
    run: Run, orders: DataFrame, key_maps: tuple[DataFrame, DataFrame]
) -> None:
    """Load each order as a fact or park it, never both. ``orders`` must be deduplicated."""
    new_orders = new_facts(run, FACT_ORDERS, orders)
    orders_with_keys = materialize(
        with_warehouse_keys(new_orders, key_maps, "left"), "orders"
    )
    reason = when(isnull("customer_id"), "no_customer")
    reason = reason.when(isnull("product_id"), "no_product")
    source_id_columns = [
        col(f"src_{key}").alias(key)
        for key in ("order_id", "customer_id", "product_id")
    ]
    unmatched = orders_with_keys.where(reason.isNotNull()).select(
        *source_id_columns, "order_date", "total_amount", reason.alias("reason")
    )
    order_ids = orders.select("order_id")

    def update_parked_orders(existing: DataFrame) -> DataFrame:
        return existing.join(order_ids, "order_id", "left_anti").unionByName(unmatched)

    run_in_parallel(
        run.spark,
        lambda: append_facts(run, FACT_ORDERS, orders_with_keys.where(reason.isNull())),
        lambda: run.rewrite(PARKED_ORDERS, order_ids, update_parked_orders),
    )

"""Deduplicate stored facts that the shop recorded more than once under different source ids.

Among duplicates, the fact with the lowest source id survives and keeps its key. ``merged_facts``
maps each removed fact to its survivor. Incremental loads read it to avoid reloading duplicates and
to link a removed order's later shipments to the surviving order. Facts from feeds are unaffected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from starloom.concurrency import run_in_parallel
from starloom.model.star import (
    FACT_INVENTORY,
    FACT_ORDERS,
    FACT_SHIPMENTS,
    MERGED_FACTS,
    source_id_column,
)
from starloom.model.table import Table
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.quality.gate import checked_run
from starloom.scratch import materialize
from starloom.sources.store import Release, Run, Store

# Two shop rows can map to the same dimension row, so the source ids are compared too.
_PRODUCT_KEYS = ("product_id", "src_product_id")
_ORDER_DEDUP_KEYS = (
    "customer_id",
    "src_customer_id",
    *_PRODUCT_KEYS,
    "order_date",
    "total_amount",
)
_SHIPMENT_DEDUP_KEYS = ("order_id", "shipment_date", "status")
_INVENTORY_DEDUP_KEYS = (*_PRODUCT_KEYS, "quantity", "location")


def deduplicate_facts(warehouse: Store) -> None:
    """Deduplicate all three fact tables in a single run. Only affected files are rewritten."""
    with checked_run(warehouse) as run:
        (removed_orders, removed_shipments), removed_inventory = run_in_parallel(
            run.spark,
            lambda: _deduplicate_orders_and_shipments(run),
            lambda: _deduplicate_fact_table(run, FACT_INVENTORY, _INVENTORY_DEDUP_KEYS),
        )
        removed = union_all([removed_orders, removed_shipments, removed_inventory])
        if not removed.isEmpty():
            previous_merges = _remap_merged_facts(run.read(MERGED_FACTS), removed)
            run.replace(MERGED_FACTS, union_all([previous_merges, removed]))


def get_fact_lineage(release: Release) -> DataFrame:
    """Map the source id of each current or merged shop fact to the source id of its survivor.

    Shipment rows also include the source id of the order that the survivor references.
    """
    orders = release.read(FACT_ORDERS).select("order_id", "src_order_id")
    shipments = lookup(release.read(FACT_SHIPMENTS), orders, "order_id")

    def select_lineage_columns(
        fact_table: Table, rows: DataFrame, *extra_columns: str
    ) -> DataFrame:
        kept_src_id = col(source_id_column(fact_table)).alias("kept_src_id")
        return rows.select(
            lit(fact_table.name).alias("table_name"), kept_src_id, *extra_columns
        )

    survivors = union_all(
        [
            select_lineage_columns(FACT_ORDERS, orders),
            select_lineage_columns(FACT_SHIPMENTS, shipments, "src_order_id"),
            select_lineage_columns(FACT_INVENTORY, release.read(FACT_INVENTORY)),
        ]
    ).dropna(subset="kept_src_id")
    removed = lookup(
        release.read(MERGED_FACTS), survivors, ["table_name", "kept_src_id"]
    )
    lineage = union_all([survivors.withColumn("src_id", col("kept_src_id")), removed])
    return lineage.select("table_name", "src_id", "kept_src_id", "src_order_id")


def _deduplicate_orders_and_shipments(run: Run) -> tuple[DataFrame, DataFrame]:
    """Deduplicate orders, then shipments, and return the duplicates removed from each.

    Shipments are first remapped to the surviving orders, which can create more duplicates.
    """
    removed_orders = _deduplicate_fact_table(run, FACT_ORDERS, _ORDER_DEDUP_KEYS)
    order_id_mapping = removed_orders.selectExpr("removed_id AS order_id", "kept_id")
    remapped_shipments = lookup(run.read(FACT_SHIPMENTS), order_id_mapping, "order_id")
    remapped_shipments = materialize(
        remapped_shipments.withColumn("order_id", col("kept_id")), "moved"
    )
    run.upsert(FACT_SHIPMENTS, remapped_shipments, "shipment_id")
    return removed_orders, _deduplicate_fact_table(
        run, FACT_SHIPMENTS, _SHIPMENT_DEDUP_KEYS
    )


def _deduplicate_fact_table(
    run: Run, fact_table: Table, dedup_keys: Sequence[str]
) -> DataFrame:
    """Delete a fact table's duplicates and return them as ``merged_facts`` rows."""
    shop_facts = run.read(fact_table).dropna(subset=source_id_column(fact_table))
    rows = shop_facts.select(
        struct(*dedup_keys).alias("values"),
        col(source_id_column(fact_table)).alias("src_id"),
        col(fact_table.key).alias("removed_id"),
    )
    survivors = rows.groupBy("values").agg(
        F.min("src_id").alias("kept_src_id"),
        min_by("removed_id", "src_id").alias("kept_id"),
        count("*").alias("entries"),
    )
    duplicates = lookup(rows, materialize(survivors.where("entries > 1")), "values")
    duplicates = materialize(
        duplicates.where("src_id > kept_src_id").drop("values", "entries")
    )
    keys_to_delete = duplicates.select(col("removed_id").alias(fact_table.key))
    if not keys_to_delete.isEmpty():
        # Record the key high-water mark before deleting, so that deleted keys are never reused.
        run.last_keys(fact_table)
        run.rewrite(
            fact_table,
            keys_to_delete,
            lambda existing: existing.join(keys_to_delete, fact_table.key, "left_anti"),
        )
    return duplicates.withColumn("table_name", lit(fact_table.name))


def _remap_merged_facts(previous_merges: DataFrame, removed: DataFrame) -> DataFrame:
    """Remap earlier merges whose survivor has now been removed to the new survivor.

    This happens when a duplicate with a lower source id was loaded after the earlier merge.
    """
    successors = removed.selectExpr(
        "table_name",
        "src_id AS kept_src_id",
        "kept_src_id AS next_src_id",
        "kept_id AS next_id",
    )
    return lookup(
        previous_merges, successors, ["table_name", "kept_src_id"], "left"
    ).withColumns(
        {
            "kept_src_id": coalesce("next_src_id", "kept_src_id"),
            "kept_id": coalesce("next_id", "kept_id"),
        }
    )

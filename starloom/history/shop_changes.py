"""Apply the shop's product changes to a warehouse that uses its own surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.concurrency import parallel_map, run_in_parallel
from starloom.history.merging import (
    APPLIED_UPDATES,
    apply_updates_in_run,
    merge_snapshot_in_run,
)
from starloom.history.versions import (
    ATTRIBUTE_COLUMNS,
    needs_new_version,
    get_current_versions,
)
from starloom.model import shop, star
from starloom.model.table import Table, text
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup, anti_join_on_id
from starloom.operators.picking import build_unique_lookup
from starloom.operators.timeline import Timeline
from starloom.plans.appending import replace_if_changed
from starloom.plans.inspection import join_parent_tables
from starloom.plans.key_maps import build_key_map, with_warehouse_keys
from starloom.quality.gate import checked_run
from starloom.scratch import materialize
from starloom.sources.extracts import Source
from starloom.sources.store import Release, Run, Store

# Rejected updates as the shop logged them, with the first matching reason: 'no_product',
# 'no_category', 'no_supplier', or 'stale' if the change predates the product's current version.
UNAPPLIED_UPDATES = Table(
    "unapplied_updates", (*star.PRODUCT_UPDATES.fields, text("reason", required=True))
)

_MISSING_REFERENCE_REASONS = {
    shop.PRODUCTS: "no_product",
    shop.CATEGORIES: "no_category",
    shop.SUPPLIERS: "no_supplier",
}
_TRACKED_COLUMNS = ("price", "product_description")


def apply_shop_updates(updates: DataFrame, source: Source, warehouse: Store) -> None:
    """Apply a change log keyed by shop ids, and store the rejected updates.

    Each update is matched to the product created from that shop product, falling back to a
    feed-sourced product with the same name. Rejected updates are retried when redelivered.
    """
    with checked_run(warehouse) as run:
        deduplicated = updates.select(star.PRODUCT_UPDATES.columns).distinct()
        pending = materialize(
            anti_join_on_id(deduplicated, run.read(APPLIED_UPDATES), "update_id")
        )
        validated = materialize(
            _resolve_and_validate_updates(run, pending, source), "updates"
        )

        source_keys = {
            table.key: col(star.SOURCE_PREFIX + table.key)
            for table in _MISSING_REFERENCE_REASONS
        }
        rejected = validated.where("reason IS NOT NULL").withColumns(source_keys)
        previously_rejected = anti_join_on_id(
            run.read(UNAPPLIED_UPDATES), pending, "update_id"
        )
        run_in_parallel(
            run.spark,
            lambda: apply_updates_in_run(run, validated.where("reason IS NULL")),
            lambda: replace_if_changed(
                run, UNAPPLIED_UPDATES, union_all([previously_rejected, rejected])
            ),
        )


def get_update_outcomes(warehouse: Release) -> DataFrame:
    """Return each update's rejection reason, or its product's as-of price and current attributes."""
    versions = warehouse.read(star.DIM_PRODUCT)
    applied = warehouse.read(APPLIED_UPDATES)
    version_starts = versions.where(
        "start_date IS NULL OR start_date < end_date"
    ).selectExpr(
        "product_id", "start_date AS change_ts", "product_scd_id", "price AS price_then"
    )
    # Versions have a null update_id, so they sort before updates with the same timestamp.
    order_by = ["change_ts", "update_id", "product_scd_id"]
    as_of_prices = (
        Timeline.of(union_all([version_starts, applied]), "product_id", order_by)
        .filled_forward("price_then")
        .where(isnotnull("update_id"))
        .select(
            "update_id", "product_id", "price_then", lit("applied").alias("outcome")
        )
    )
    parent_columns = {
        star.DIM_CATEGORY: ["category_name"],
        star.DIM_SUPPLIER: ["supplier_name"],
    }
    current = join_parent_tables(
        warehouse, get_current_versions(versions), parent_columns
    )
    rejected = warehouse.read(UNAPPLIED_UPDATES).selectExpr(
        "update_id", "reason AS outcome"
    )
    return union_all(
        [lookup(as_of_prices, current, "product_id", keys_from=applied), rejected]
    ).select(
        "update_id",
        "outcome",
        "price_then",
        "product_name",
        *_TRACKED_COLUMNS,
        "category_name",
        "supplier_name",
    )


def sync_shop_products(
    run: Run, tables: Mapping[Table, DataFrame], load_time: datetime
) -> None:
    """Add a version for each existing product whose price or description differs in the shop.

    Products created from a shop row are matched by source id. The rest are compared with the first
    shop product of the same name: if all current versions with that name differ, the product that
    the name resolves to is updated. Shop products with a missing category or supplier are ignored.
    """
    valid_products = tables[shop.PRODUCTS]
    for parent in shop.get_parent_tables(shop.PRODUCTS):
        parent_ids = tables[parent].select(parent.key)
        valid_products = lookup(
            valid_products,
            parent_ids,
            parent.key,
            "left_semi",
            keys_from=tables[shop.PRODUCTS],
        )
    incoming = valid_products.select(
        col("product_id").alias("src_product_id"),
        "product_name",
        struct(*_TRACKED_COLUMNS).alias("offered"),
    )
    current = get_current_versions(
        run.read(star.DIM_PRODUCT), [*ATTRIBUTE_COLUMNS, "src_product_id"]
    )
    incoming, current = parallel_map(run.spark, materialize, [incoming, current])

    has_changed = needs_new_version(struct(*_TRACKED_COLUMNS), col("offered"))
    change_columns = (
        "product_id",
        "category_id",
        "supplier_id",
        "product_name",
        "offered.*",
    )
    changes_by_id = current.join(incoming.drop("product_name"), "src_product_id").where(
        has_changed
    )
    name_lookup = build_unique_lookup(
        incoming, "product_name", "src_product_id", "offered"
    ).drop("src_product_id")
    changes_by_name = (
        lookup(current.where("src_product_id IS NULL"), name_lookup, "product_name")
        .groupBy("product_name")
        .agg(
            F.min(struct(*change_columns)).alias("first"),
            every(has_changed).alias("all_differ"),
        )
        .where("all_differ")
    )
    changes = materialize(
        changes_by_id.select(*change_columns).union(changes_by_name.select("first.*")),
        "changes",
    )
    if not changes.isEmpty():
        merge_snapshot_in_run(run, changes, load_time)


def _resolve_and_validate_updates(
    run: Run, updates: DataFrame, source: Source
) -> DataFrame:
    """Map updates to warehouse keys and add a rejection ``reason``, null for valid updates."""

    def get_key_map(table: Table) -> DataFrame:
        dimension = star.SOURCE_TO_TARGET[table]
        is_product = table is shop.PRODUCTS
        source_rows = source.read(table)
        return build_key_map(
            run, dimension, source_rows, used_by=updates, feed_names_only=is_product
        )

    product_key_map, *other_key_maps = parallel_map(
        run.spark, get_key_map, _MISSING_REFERENCE_REASONS
    )
    version_starts = get_current_versions(run.read(star.DIM_PRODUCT), ["start_date"])
    product_key_map = lookup(product_key_map, version_starts, "product_id")
    product_key_map = product_key_map.select(
        "src_product_id", "product_id", "start_date"
    )
    reason = coalesce(
        *(
            when(isnull(table.key), reason)
            for table, reason in _MISSING_REFERENCE_REASONS.items()
        ),
        when(col("change_ts") < col("start_date"), "stale"),
    )
    return with_warehouse_keys(
        updates, [product_key_map, *other_key_maps], "left"
    ).withColumn("reason", reason)

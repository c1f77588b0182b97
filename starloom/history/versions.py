"""Helpers to define, query and initialize the SCD Type 2 product dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct

from starloom.model.star import DIM_PRODUCT, OPEN_END_TIMESTAMP
from starloom.operators.keys import unique_key_offset
from starloom.quality.gate import checked_run
from starloom.sources.store import Store

# Product attributes stored on each version. History is tracked only for price and description.
ATTRIBUTE_COLUMNS = (
    "category_id",
    "supplier_id",
    "product_name",
    "product_description",
    "price",
)


def open_period_columns(start: Column) -> dict[str, Column]:
    """Return the validity columns for a current version effective from ``start``."""
    return {
        "start_date": start,
        "end_date": lit(OPEN_END_TIMESTAMP),
        "current_flag": lit(True),
    }


def period_end_columns(end: Column) -> dict[str, Column]:
    """Return ``end_date`` and ``current_flag``, treating a null ``end`` as still current."""
    return {
        "end_date": coalesce(end, lit(OPEN_END_TIMESTAMP)),
        "current_flag": end.isNull(),
    }


def needs_new_version(old: Column, new: Column, *, null_safe: bool = False) -> Column:
    """Return whether the price or description differs between two product structs.

    A description changing to or from null counts as a change only with ``null_safe``.
    """
    old_desc = old["product_description"]
    new_desc = new["product_description"]
    desc_changed = (
        ~old_desc.eqNullSafe(new_desc)
        if null_safe
        else (old_desc != new_desc).eqNullSafe(True)
    )
    return (old["price"] != new["price"]) | desc_changed


def get_current_versions(
    versions: DataFrame, columns: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Return each product's current version, with both ids and the given columns.

    If an invalid history has several versions flagged current, the highest ``product_scd_id`` wins.
    """
    latest_values = [max_by(name, "product_scd_id").alias(name) for name in columns]
    return (
        versions.where("current_flag")
        .groupBy("product_id")
        .agg(F.max("product_scd_id").alias("product_scd_id"), *latest_values)
    )


def build_product_key_lookup(versions: DataFrame, column: str) -> DataFrame:
    """Map each value of ``column`` to a ``product_id`` and ``product_scd_id``.

    Prefers the matching current version with the lowest ``product_id``. Falls back to closed
    versions, so a renamed product can still be found by its old name.
    """
    is_closed = ~col("current_flag").eqNullSafe(True)
    sort_key = struct(is_closed, "product_id", -col("product_scd_id"))
    keys = [
        min_by(key, sort_key).alias(key) for key in ("product_id", "product_scd_id")
    ]
    return versions.groupBy(column).agg(*keys)


def import_versions(warehouse: Store, versions: DataFrame) -> None:
    """Import an external version history as is, without validating or repairing it."""
    lineage_columns = {"origin": lit("stored"), "origin_id": col("product_scd_id")}
    versions = versions.withColumns(lineage_columns)
    is_current = col("current_flag").eqNullSafe(True)
    with warehouse.run() as run:
        run.replace(DIM_PRODUCT, versions.where(is_current))
        run.append(DIM_PRODUCT, versions.where(~is_current))


def migrate_to_scd2(warehouse: Store, load_time: datetime) -> None:
    """Migrate an unversioned product dimension to SCD Type 2, with one current version per product.

    Products keep their ids, so facts stay valid. Columns that are not in the versioned schema are
    dropped. Does nothing if the dimension is already versioned.
    """
    with checked_run(warehouse) as run:
        if run.holds(DIM_PRODUCT):
            return
        scd_columns = {
            "product_scd_id": unique_key_offset(["product_id"]),
            "origin": lit("migration"),
            **open_period_columns(lit(load_time)),
        }
        run.replace(
            DIM_PRODUCT, run.read_named(DIM_PRODUCT.name).withColumns(scd_columns)
        )

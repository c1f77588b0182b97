"""Product history jobs that run on a folder of extracts.

Jobs that modify the dimension work on a copy in the cluster's shared scratch storage.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starloom.history import merging
from starloom.history.as_of import catalog_as_of, with_list_price
from starloom.history.audit import audit_versions
from starloom.history.replay import restate_history
from starloom.history.versions import import_versions, migrate_to_scd2
from starloom.model import shop
from starloom.model.star import (
    DIM_PRODUCT,
    PRICE_HISTORY,
    PRODUCT_UPDATES,
    PRODUCT_VERSIONS,
)
from starloom.sources.extracts import SNAPSHOT_TIME, Extracts, read_extracts
from starloom.sources.store import Store

YEAR_START_TIMESTAMPS = tuple(
    datetime(year, 1, 1, tzinfo=timezone.utc) for year in range(2022, 2026)
)


def product_scd2_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change log, creating a version for each price or description change."""
    warehouse = _load_product_dimension(spark, folder)
    merging.apply_updates(warehouse, Extracts(spark, folder).read(PRODUCT_UPDATES))
    return _read_versions_with_lineage(warehouse)


def product_scd2_merge_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest update per product and report the action taken on its current version."""
    warehouse = _load_product_dimension(spark, folder)
    before = warehouse.release()
    merging.merge_latest(warehouse, Extracts(spark, folder).read(PRODUCT_UPDATES))
    return merging.build_merge_report(before, warehouse.release())


def product_scd2_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Update the history from a full snapshot of the shop's products, without a change log."""
    warehouse = _load_product_dimension(spark, folder)
    merging.merge_snapshot(
        warehouse, Extracts(spark, folder).read(shop.PRODUCTS), SNAPSHOT_TIME
    )
    return _read_versions_with_lineage(warehouse)


def product_price_update_by_name(
    spark: SparkSession,
    folder: str,
    name: str = "Velmora Gouache Pan Tin Ochre",
    price: Decimal = Decimal("29.99"),
    time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Update a product's price by name, keeping the old price as history."""
    warehouse = _load_product_dimension(spark, folder)
    merging.update_price_by_name(warehouse, name, price, time)
    return _read_versions_with_lineage(warehouse)


def product_scd2_migrate(spark: SparkSession, folder: str) -> DataFrame:
    """Write the products without history, then migrate the table to the SCD2 schema."""
    warehouse = Store.fresh(spark, "warehouse")
    unversioned_table = replace(shop.PRODUCTS, name=DIM_PRODUCT.name)
    with warehouse.run() as run:
        run.replace(unversioned_table, Extracts(spark, folder).read(shop.PRODUCTS))
    migrate_to_scd2(warehouse, SNAPSHOT_TIME)
    return warehouse.read(DIM_PRODUCT).select(PRODUCT_VERSIONS.columns)


def product_history_restate(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store a clean price and description history, including backdated updates."""
    versions, updates = read_extracts(spark, folder, PRODUCT_VERSIONS, PRODUCT_UPDATES)
    with Store.fresh(spark, "warehouse").run() as run:
        return run.replace(PRICE_HISTORY, restate_history(versions, updates))


def product_versions_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report versions with missing or inconsistent dates and flags, gaps, overlaps or no change."""
    return audit_versions(Extracts(spark, folder).read(PRODUCT_VERSIONS))


def product_catalog_as_of(
    spark: SparkSession,
    folder: str,
    moments: tuple[datetime, ...] = YEAR_START_TIMESTAMPS,
) -> DataFrame:
    """Return the product catalog as of each given timestamp."""
    return catalog_as_of(Extracts(spark, folder).read(PRODUCT_VERSIONS), moments)


def orders_priced_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order with the product version and list price valid on its order date."""
    orders, versions = read_extracts(spark, folder, shop.ORDERS, PRODUCT_VERSIONS)
    return with_list_price(orders.drop("customer_id"), versions)


def _load_product_dimension(spark: SparkSession, folder: str) -> Store:
    warehouse = Store.fresh(spark, "warehouse")
    import_versions(warehouse, Extracts(spark, folder).read(PRODUCT_VERSIONS))
    return warehouse


def _read_versions_with_lineage(warehouse: Store) -> DataFrame:
    return warehouse.read(DIM_PRODUCT).select(
        "origin", "origin_id", *PRODUCT_VERSIONS.columns
    )

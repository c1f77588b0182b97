"""Incremental load queries that run on a folder of extracts.

Each query creates a warehouse in the cluster's shared folder, loads it incrementally from the shop
tables and returns the stored result. Warehouses initialized from the product versions extract use
the same IDs as the shop, as that extract does.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.history.shop_changes import apply_shop_updates, get_update_outcomes
from starloom.history.versions import import_versions
from starloom.model import shop, star
from starloom.model.feeds import PARTIES, SALES
from starloom.model.table import Field, Table, serial
from starloom.operators.picking import get_last_per_key
from starloom.plans import feed_load, top_up
from starloom.plans.appending import append_densely_keyed, append_keyed
from starloom.plans.calendar import with_date
from starloom.plans.doubles import get_fact_lineage, deduplicate_facts
from starloom.plans.held_rows import HELD_ROWS
from starloom.plans.inspection import (
    product_name_report,
    compare_row_counts,
    join_parent_tables,
)
from starloom.plans.key_maps import (
    build_fact_key_map,
    build_shared_id_key_map,
    build_shared_id_order_key_maps,
)
from starloom.plans.overwrite import diff_members, upsert_members
from starloom.plans.warehouse_load import load_warehouse
from starloom.quality.gate import checked_run
from starloom.scratch import new_folder
from starloom.sources.extracts import SNAPSHOT_TIME, Extracts, read_extracts
from starloom.sources.store import Run, Store
from starloom.staging.queries import party_feed_typed, sales_feed_typed

# For tables loaded in two runs, the first run loads the orders before this date.
SECOND_RUN_FROM = date(2024, 10, 1)

# Shop orders with dense (gap-free) surrogate keys.
KEYED_ORDERS = Table(
    "keyed_orders", (serial("order_key"), *shop.ORDERS.fields, Field("load_run", "int"))
)


def warehouse_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from the feeds and count the rows added by each of two incremental loads."""
    source, warehouse = _build_warehouse_from_feeds(spark, folder)
    releases = {"rows_before": warehouse.release()}
    for label in ("once", "twice"):
        top_up.top_up_warehouse(source, warehouse, SNAPSHOT_TIME)
        releases[label] = warehouse.release()
    return compare_row_counts(releases, star.TABLES).selectExpr(
        "table_name",
        "rows_before",
        "once - rows_before AS rows_added",
        "twice - once AS rows_added_again",
    )


def warehouse_top_up_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run two incremental loads, adding an SCD Type 2 version for each changed product."""
    source, warehouse = _build_warehouse_from_feeds(spark, folder)
    initial_release = warehouse.release()
    for _ in range(2):
        top_up.top_up_warehouse(
            source, warehouse, SNAPSHOT_TIME + timedelta(1), track_changes=True
        )
    return product_name_report(initial_release, warehouse.release())


def warehouse_apply_shop_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the shop's change log after an incremental load and return each update's outcome."""
    source, warehouse = _build_warehouse_from_feeds(spark, folder)
    top_up.top_up_warehouse(source, warehouse, SNAPSHOT_TIME)
    apply_shop_updates(source.read(star.PRODUCT_UPDATES), source, warehouse)
    return get_update_outcomes(warehouse.release())


def warehouse_top_up_held_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load an empty warehouse with column length checks and return the quarantined rows."""
    warehouse = Store.fresh(spark, "warehouse")
    top_up.top_up_warehouse(
        Extracts(spark, folder), warehouse, SNAPSHOT_TIME, check_lengths=True
    )
    return warehouse.read(HELD_ROWS).drop("record")


def warehouse_remove_double_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the facts loaded from the shop, rerun the load and return the fact lineage."""
    source = Extracts(spark, folder)
    warehouse = Store.fresh(spark, "warehouse")
    top_up.top_up_warehouse(source, warehouse, SNAPSHOT_TIME)
    deduplicate_facts(warehouse)
    top_up.top_up_warehouse(source, warehouse, SNAPSHOT_TIME)
    return get_fact_lineage(warehouse.release())


def increment_dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Insert shop categories whose name is not yet in the warehouse."""
    (categories,) = read_extracts(spark, folder, shop.CATEGORIES)
    sales = sales_feed_typed(spark, folder)
    return _load_dimension_increment(
        star.DIM_CATEGORY, feed_load.add_categories, sales, categories
    )


def increment_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Insert shop suppliers whose name is not yet in the warehouse."""
    (suppliers,) = read_extracts(spark, folder, shop.SUPPLIERS)
    parties = party_feed_typed(spark, folder)
    return _load_dimension_increment(
        star.DIM_SUPPLIER, feed_load.add_suppliers, parties, suppliers
    )


def increment_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Insert shop customers whose email is not yet in the warehouse."""
    (customers,) = read_extracts(spark, folder, shop.CUSTOMERS)
    parties = party_feed_typed(spark, folder)
    return _load_dimension_increment(
        star.DIM_CUSTOMER, feed_load.add_customers, parties, customers
    )


def increment_dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Insert shop employees whose contact is missing or not yet in the warehouse."""
    (employees,) = read_extracts(spark, folder, shop.EMPLOYEES)
    parties = party_feed_typed(spark, folder)
    return _load_dimension_increment(
        star.DIM_EMPLOYEE, feed_load.add_employees, parties, employees
    )


def increment_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Insert an open version for each shop product whose name is not yet in the dimension."""
    source = Extracts(spark, folder)
    warehouse = Store.fresh(spark, "warehouse")
    import_versions(warehouse, source.read(star.PRODUCT_VERSIONS))
    parent_columns = {
        shop.CATEGORIES: ["category_name"],
        shop.SUPPLIERS: ["supplier_name"],
    }
    key_maps = [
        build_shared_id_key_map(source.read(parent), parent.key)
        for parent in parent_columns
    ]
    with checked_run(warehouse) as run:
        new_products = top_up.find_new_members(
            run, star.DIM_PRODUCT, source.read(shop.PRODUCTS)
        )
        inserted = top_up.append_products(run, new_products, SNAPSHOT_TIME, *key_maps)
    return join_parent_tables(source, inserted, parent_columns).select(
        "src_product_id",
        "product_scd_id",
        "product_name",
        "product_description",
        "price",
        "category_name",
        "supplier_name",
        "start_date",
        "end_date",
        "current_flag",
    )


def increment_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load order facts in two runs, resolving customer, current product version and date keys."""
    source = Extracts(spark, folder)
    warehouse = Store.fresh(spark, "warehouse")
    key_maps = build_shared_id_order_key_maps(source)
    for orders in _order_snapshots_per_run(source.read(shop.ORDERS)):
        with checked_run(warehouse) as run:
            top_up.add_facts(run, star.FACT_ORDERS, orders, *key_maps)
    facts = run.read(star.FACT_ORDERS)
    parent_columns = {
        shop.CUSTOMERS: ["email"],
        star.PRODUCT_VERSIONS: ["product_name"],
    }
    return with_date(
        run,
        join_parent_tables(source, facts, parent_columns),
        "order_date",
        keys_from=facts,
    ).select(
        "src_order_id",
        "order_id",
        "load_run",
        "email",
        "product_id",
        "product_name",
        "order_date",
        "total_amount",
    )


def increment_fact_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Load shipment facts in two runs, deferring each shipment until its order is loaded."""
    source = Extracts(spark, folder)
    warehouse = Store.fresh(spark, "warehouse")
    for orders in _order_snapshots_per_run(source.read(shop.ORDERS)):
        with checked_run(warehouse) as run:
            top_up.add_facts(run, star.FACT_ORDERS, orders)
            order_keys = build_fact_key_map(run, star.FACT_ORDERS)
            top_up.add_facts(
                run, star.FACT_SHIPMENTS, source.read(shop.SHIPMENTS), order_keys
            )
    facts = run.read(star.FACT_SHIPMENTS)
    joined = join_parent_tables(run, facts, {star.FACT_ORDERS: ["src_order_id"]})
    return with_date(run, joined, "shipment_date", keys_from=facts).select(
        "src_shipment_id",
        "shipment_id",
        "load_run",
        "src_order_id",
        "shipment_date",
        "status",
    )


def increment_fact_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Load inventory facts before and after adding the shop's new products to the key map."""
    source = Extracts(spark, folder)
    warehouse = Store.fresh(spark, "warehouse")
    current_ids = (
        source.read(star.PRODUCT_VERSIONS).where("current_flag").select("product_id")
    )
    for known_ids in (
        current_ids,
        current_ids.union(source.read(shop.PRODUCTS).select("product_id")),
    ):
        with checked_run(warehouse) as run:
            product_keys = build_shared_id_key_map(known_ids.distinct(), "product_id")
            top_up.add_facts(
                run, star.FACT_INVENTORY, source.read(shop.INVENTORY), product_keys
            )
    return warehouse.read(star.FACT_INVENTORY).select(
        "src_inventory_id",
        "inventory_id",
        "load_run",
        "product_id",
        "quantity",
        "location",
    )


def upsert_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert shop customers into a dimension deduplicated by email (SCD Type 1)."""
    warehouse = Store.fresh(spark, "warehouse")
    sort_columns = ["file_name", "line_no"]
    feed_customers = party_feed_typed(spark, folder).select(
        *sort_columns, *feed_load.CUSTOMER_FIELDS
    )
    with warehouse.run() as initial_run:
        latest = get_last_per_key(feed_customers, ["email"], sort_columns)
        append_keyed(initial_run, star.DIM_CUSTOMER, latest, ["email"])
    upsert_members(
        warehouse, star.DIM_CUSTOMER, Extracts(spark, folder).read(shop.CUSTOMERS)
    )
    return diff_members(initial_run, warehouse.release(), star.DIM_CUSTOMER)


def surrogate_keys_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders in two batches, with dense surrogate keys continuing from the stored maximum."""
    (orders,), store = read_extracts(spark, folder, shop.ORDERS), Store.fresh(
        spark, "keyed-orders"
    )
    in_first_batch = col("order_date") < SECOND_RUN_FROM
    for batch in (orders.where(in_first_batch), orders.where(~in_first_batch)):
        with store.run() as run:
            append_densely_keyed(
                run, KEYED_ORDERS, batch, ["product_id", "order_date", "order_id"]
            )
    return store.read(KEYED_ORDERS).selectExpr(
        "order_id", "load_run AS load_no", "order_key"
    )


def _build_warehouse_from_feeds(
    spark: SparkSession, folder: str
) -> tuple[Extracts, Store]:
    source = Extracts(spark, folder)
    sales = source.read(SALES.as_text)
    parties = source.read(PARTIES.as_text)
    return source, load_warehouse(
        sales, parties, SNAPSHOT_TIME, new_folder(spark, "warehouse")
    )


def _load_dimension_increment(
    dimension: Table,
    add_from_feed: Callable[[Run, Table, DataFrame], DataFrame],
    feed_rows: DataFrame,
    shop_rows: DataFrame,
) -> DataFrame:
    warehouse = Store.fresh(feed_rows.sparkSession, "warehouse")
    with warehouse.run() as run:
        add_from_feed(run, dimension, feed_rows)
    with checked_run(warehouse) as run:
        inserted = top_up.add_members(run, dimension, shop_rows)
    return inserted.select(star.source_id_column(dimension), *shop_rows.columns)


def _order_snapshots_per_run(orders: DataFrame) -> list[DataFrame]:
    return [orders.where(col("order_date") < SECOND_RUN_FROM), orders]

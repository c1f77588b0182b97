"""Queries that run the feed loads on a folder of extracts.

Each load populates a new store in the cluster's shared folder and returns the stored data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, posexplode

from starloom.concurrency import run_in_parallel
from starloom.model import shop, star
from starloom.model.feeds import FEEDS, PARTIES, SALES
from starloom.model.table import Table
from starloom.operators.joins import lookup
from starloom.operators.picking import assign_random_candidates
from starloom.plans import feed_load
from starloom.plans.calendar import add_dates, with_date
from starloom.plans.deliveries import LoadFactory
from starloom.plans.feed_load import DEFAULT_SEED, FeedLoad
from starloom.plans.inspection import (
    compute_control_totals,
    compare_row_counts,
    join_parent_tables,
)
from starloom.plans.shop_load import ShopLoad, generate_starter_orders
from starloom.plans.warehouse_load import WarehouseLoad, load_warehouse
from starloom.quality.gate import checked_run
from starloom.scratch import materialize, new_folder
from starloom.sources.extracts import SNAPSHOT_TIME, Extracts, read_extracts
from starloom.sources.store import Run, Store
from starloom.staging.cleaning import stage_records
from starloom.staging.queries import party_feed_typed, sales_feed_typed

_SHOP_LOAD_FACTORY = partial(ShopLoad, seed=DEFAULT_SEED)
_WAREHOUSE_LOAD_FACTORY = partial(
    WarehouseLoad, seed=DEFAULT_SEED, load_time=SNAPSHOT_TIME
)
_CATALOGUE_COLUMNS = [
    name for name in SALES.columns if name.startswith(("category_", "product_"))
]


def warehouse_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all nine star schema tables from the feeds and return row counts and control totals."""
    sales, parties = read_extracts(spark, folder, SALES.as_text, PARTIES.as_text)
    warehouse = load_warehouse(
        sales, parties, SNAPSHOT_TIME, new_folder(spark, "warehouse")
    )
    return compute_control_totals(warehouse.release(), star.TABLES)


def warehouse_second_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Load pre-2024 files, then files from October 2023 onward twice, and count the added rows."""
    feeds = dict(
        zip(FEEDS, read_extracts(spark, folder, SALES.as_text, PARTIES.as_text))
    )
    first_batch = [
        df.where(f"file_name < '{feed.name}_2024-01'") for feed, df in feeds.items()
    ]
    second_batch = [
        df.where(f"file_name >= '{feed.name}_2023-10'") for feed, df in feeds.items()
    ]
    location = new_folder(spark, "warehouse")
    releases = {
        label: load_warehouse(*batch, SNAPSHOT_TIME, location).release()
        for label, batch in {
            "rows_before": first_batch,
            "once": second_batch,
            "twice": second_batch,
        }.items()
    }
    totals = compute_control_totals(releases["twice"], star.TABLES)
    return totals.join(
        compare_row_counts(releases, star.TABLES), "table_name"
    ).selectExpr(
        "table_name",
        "rows_before",
        "once - rows_before AS rows_added",
        "twice - once AS rows_added_again",
        "total",
    )


def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Load one category per distinct name and description in the sales feed."""
    return _load_single_table(
        feed_load.add_categories, shop.CATEGORIES, sales_feed_typed(spark, folder)
    )


def load_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Load one supplier per distinct name, contact and country in the party feed."""
    return _load_single_table(
        feed_load.add_suppliers, shop.SUPPLIERS, party_feed_typed(spark, folder)
    )


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load one customer per distinct set of customer attributes in the party feed."""
    return _load_single_table(
        feed_load.add_customers, shop.CUSTOMERS, party_feed_typed(spark, folder)
    )


def load_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Load one employee per distinct name, role and contact in the party feed."""
    return _load_single_table(
        feed_load.add_employees, shop.EMPLOYEES, party_feed_typed(spark, folder)
    )


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the feed's order and shipment dates, flagging order dates."""
    exploded_dates = posexplode(array("order_date", "shipment_date")).alias(
        "field", "date"
    )
    distinct_dates = materialize(
        sales_feed_typed(spark, folder)
        .select(exploded_dates)
        .groupBy("date")
        .agg(bool_or(col("field") == 0).alias("is_order_date"))
    )
    with checked_run(Store.fresh(spark, "warehouse")) as run:
        dim_date = add_dates(run, distinct_dates, "date")
    return dim_date.join(distinct_dates, "date").select(
        *star.DIM_DATE.columns, "is_order_date"
    )


def load_shop_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the shop's products and return them with their category and supplier names."""
    with _staged_sales_load(
        spark, folder, _SHOP_LOAD_FACTORY, catalogue_only=True
    ) as load:
        products = load.add_catalogue()
    parent_columns = {
        shop.CATEGORIES: ["category_name"],
        shop.SUPPLIERS: ["supplier_name"],
    }
    return join_parent_tables(load.run, products, parent_columns).select(
        "product_id",
        "category_id",
        "supplier_id",
        "category_name",
        "supplier_name",
        "product_name",
        "product_description",
        "price",
        "stock_quantity",
    )


def load_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Load the distinct inventory records, each matched to a single product by name."""
    with _staged_sales_load(spark, folder, _SHOP_LOAD_FACTORY) as load:
        load.add_catalogue()
        inventory = load.add_inventory()
    enriched = join_parent_tables(
        load.run, inventory, {shop.PRODUCTS: ["product_name"]}
    )
    return enriched.select(
        "inventory_id", "product_id", "product_name", "quantity", "location"
    )


def load_shop_orders_and_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the shop's orders, each with a random customer, and return their shipments."""
    with _staged_sales_load(spark, folder, _SHOP_LOAD_FACTORY) as load:
        run_in_parallel(spark, load.add_catalogue, load.add_order_parents)
        orders, shipments = load.add_orders_and_shipments()
    parent_columns = {shop.CUSTOMERS: ["email"], shop.PRODUCTS: ["product_name"]}
    return lookup(
        shipments, join_parent_tables(load.run, orders, parent_columns), "order_id"
    ).select(
        "shipment_id",
        "order_id",
        "email",
        "product_name",
        "order_date",
        "total_amount",
        "shipment_date",
        "status",
    )


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the product dimension, with one current version per product."""
    with _staged_sales_load(
        spark, folder, _WAREHOUSE_LOAD_FACTORY, catalogue_only=True
    ) as load:
        products = load.add_catalogue()
    parent_columns = {
        star.DIM_CATEGORY: ["category_name"],
        star.DIM_SUPPLIER: ["supplier_name"],
    }
    return join_parent_tables(load.run, products, parent_columns).select(
        "product_scd_id",
        "product_id",
        "category_id",
        "category_name",
        "supplier_name",
        "product_name",
        "product_description",
        "price",
        "start_date",
        "end_date",
        "current_flag",
    )


def load_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order facts and return them with their dimension attributes."""
    with _staged_sales_load(spark, folder, _WAREHOUSE_LOAD_FACTORY) as load:
        run_in_parallel(spark, load.add_catalogue, load.add_order_parents)
        orders = load.add_orders(load.per_product(*feed_load.ORDER_FIELDS))
    parent_columns = {star.DIM_CUSTOMER: ["email"], star.DIM_PRODUCT: ["product_name"]}
    enriched_orders = join_parent_tables(load.run, orders, parent_columns)
    return with_date(load.run, enriched_orders, "order_date", keys_from=orders).select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date_id",
        "email",
        "product_name",
        "order_date",
        "total_amount",
    )


def load_fact_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the shipment facts and return them with their order details and shipment date."""
    with _staged_sales_load(spark, folder, _WAREHOUSE_LOAD_FACTORY) as load:
        run_in_parallel(spark, load.add_catalogue, load.add_order_parents)
        orders, shipments = load.add_orders_and_shipments()
    enriched_orders = join_parent_tables(
        load.run, orders, {star.DIM_PRODUCT: ["product_name"]}
    )
    dated_orders = with_date(load.run, enriched_orders, "order_date", keys_from=orders)
    dated_shipments = with_date(load.run, shipments, "shipment_date")
    return lookup(
        dated_shipments, dated_orders, "order_id", keys_from=shipments
    ).select(
        "shipment_id",
        "order_id",
        "shipment_date_id",
        "product_name",
        "order_date",
        "total_amount",
        "shipment_date",
        "status",
    )


def assign_random_suppliers(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each product a reproducible random supplier, for feeds that don't link the two."""
    products, suppliers = read_extracts(spark, folder, shop.PRODUCTS, shop.SUPPLIERS)
    candidates = suppliers.select("supplier_id", "supplier_name")
    return assign_random_candidates(
        products.select("product_id"), ["product_id"], candidates, "supplier_id", seed
    )


def starter_orders_top_100(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 sale-customer pairs as starter orders for a new shop."""
    return generate_starter_orders(
        sales_feed_typed(spark, folder), party_feed_typed(spark, folder), 100
    )


def _load_single_table(
    load_fn: Callable[[Run, Table, DataFrame], DataFrame], table: Table, df: DataFrame
) -> DataFrame:
    with checked_run(Store.fresh(df.sparkSession, table.name), lengths=True) as run:
        return load_fn(run, table, df)


@contextmanager
def _staged_sales_load(
    spark: SparkSession,
    folder: str,
    make_load: LoadFactory,
    *,
    catalogue_only: bool = False,
) -> Iterator[FeedLoad]:
    """Stage the sales feed, or only its catalogue columns, and yield a load to run step by step."""
    with checked_run(Store.fresh(spark, "load"), lengths=True) as run:
        if catalogue_only:
            sales = materialize(
                sales_feed_typed(spark, folder).select(_CATALOGUE_COLUMNS).distinct()
            )
        else:
            sales = stage_records(
                Extracts(spark, folder).read(SALES.as_text), SALES
            ).accepted
        yield make_load(run, sales, party_feed_typed(spark, folder))

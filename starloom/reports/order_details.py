"""Denormalised table with one row per order, for reporting tools that cannot join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.dates import calendar_attributes
from starloom.model import shop
from starloom.model.table import MONEY, Field, Table, text
from starloom.operators.joins import lookup
from starloom.plans.inspection import join_parent_tables
from starloom.scratch import materialize
from starloom.sources.extracts import Source
from starloom.sources.store import Store

ORDER_DETAILS = Table(
    "order_details",
    (
        Field("order_id", "bigint", required=True),
        Field("order_date", "date", required=True),
        Field("total_amount", MONEY, required=True),
        text("email", required=True),
        text("product_name", required=True),
        text("category_name", required=True),
        text("supplier_name", required=True),
        text("country"),
        Field("year", "int", required=True),
        Field("quarter", "int", required=True),
        Field("month", "int", required=True),
        Field("week_of_year", "int", required=True),
    ),
)


def publish_order_details(source: Source, target: Store) -> DataFrame:
    """Overwrite the table with orders whose foreign keys all resolve, and return the stored table.

    Categories and suppliers are joined to the products first, so that the orders pass through two
    joins instead of four. Files are sorted by date, so date filters can skip most Parquet pages.
    """
    parent_columns = {
        shop.CATEGORIES: ["category_name"],
        shop.SUPPLIERS: ["supplier_name", "country"],
    }
    products = join_parent_tables(
        source, source.read(shop.PRODUCTS), parent_columns
    ).select("product_id", "product_name", "category_name", "supplier_name", "country")
    orders = source.read(shop.ORDERS)
    with target.run() as run:
        orders_with_email = join_parent_tables(
            source, orders, {shop.CUSTOMERS: ["email"]}
        )
        details = lookup(
            orders_with_email,
            materialize(products, "catalogue"),
            "product_id",
            keys_from=orders,
        )
        sorted_details = details.sortWithinPartitions("order_date")
        return run.replace(
            ORDER_DETAILS, sorted_details.withColumns(calendar_attributes("order_date"))
        )

"""Load the two wide CSV feeds into the shop's eight normalised tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from starloom.model import shop
from starloom.operators.joins import null_safe_anti_join
from starloom.operators.picking import assign_random_candidates
from starloom.plans.appending import append_keyed, append_missing
from starloom.plans.deliveries import load_new_csv_files
from starloom.plans.feed_load import DEFAULT_SEED, FeedLoad
from starloom.sources.store import Store

# Columns that uniquely identify an order in the feed.
_ORDER_COLUMNS = ["product_id", "order_date", "total_amount"]


def load_shop_from_csv(
    spark: SparkSession,
    sales_path: str,
    party_path: str,
    location: str,
    seed: int = DEFAULT_SEED,
) -> Store:
    """Load both feeds into the shop at ``location`` and publish the result atomically."""
    store = Store(spark, location)
    load_new_csv_files(store, sales_path, party_path, partial(ShopLoad, seed=seed))
    return store


class ShopLoad(FeedLoad):
    CATEGORIES = shop.CATEGORIES
    SUPPLIERS = shop.SUPPLIERS
    CUSTOMERS = shop.CUSTOMERS
    EMPLOYEES = shop.EMPLOYEES
    PRODUCTS = shop.PRODUCTS
    INVENTORY = shop.INVENTORY
    ORDERS = shop.ORDERS
    ORDER_IDENTITY = _ORDER_COLUMNS

    def add_orders(self, orders: DataFrame) -> DataFrame:
        """Append new orders, each with a random customer because the feeds don't specify one."""
        new_orders = null_safe_anti_join(
            orders, self.run.read(shop.ORDERS), _ORDER_COLUMNS
        )
        customers = self.run.read(shop.CUSTOMERS).select("customer_id")
        with_customer = assign_random_candidates(
            new_orders, _ORDER_COLUMNS, customers, "customer_id", self.seed
        )
        return append_keyed(self.run, shop.ORDERS, with_customer, _ORDER_COLUMNS)

    def add_shipments(self, shipments: DataFrame) -> DataFrame:
        """Append new shipments, including those that have no shipment date yet."""
        return append_missing(self.run, shop.SHIPMENTS, shipments)


def generate_starter_orders(
    sales: DataFrame, parties: DataFrame, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of the sorted cross join of distinct sales and emails.

    The full cross join is never computed. With m distinct emails, position p pairs sale ``p // m``
    with email ``p % m``, so only the first ``limit`` rows of each side are needed.
    """

    def collect_top_n(df: DataFrame) -> DataFrame:
        top_rows = df.distinct().orderBy(df.columns).limit(limit)
        return top_rows.agg(sort_array(collect_list(struct("*"))).alias("leading"))

    orders = sales.selectExpr(
        "order_date", "product_name", "order_total_amount AS total_amount"
    )
    numbered_sales = collect_top_n(orders).selectExpr(
        "posexplode(leading) AS (sale_no, sale)"
    )
    positions = (
        collect_top_n(parties.select("email"))
        .where(size("leading") > 0)
        .select("leading", explode(sequence(lit(0), lit(limit - 1))).alias("place"))
        .selectExpr(
            "place + 1 AS position",
            "place DIV size(leading) AS sale_no",
            "leading[place % size(leading)].email AS email",
        )
    )
    return positions.join(numbered_sales, "sale_no").select(
        "position", "sale.*", "email"
    )

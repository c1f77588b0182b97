"""Build the star schema (six dimensions and three fact tables) from the sales and party feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.concurrency import run_in_parallel
from starloom.history.versions import open_period_columns, build_product_key_lookup
from starloom.model import star
from starloom.operators.joins import null_safe_anti_join
from starloom.plans.appending import append_keyed, append_missing
from starloom.plans.calendar import add_dates, with_date_id
from starloom.plans.deliveries import load_new_csv_files, load_records
from starloom.plans.feed_load import DEFAULT_SEED, FeedLoad
from starloom.sources.store import Store

# Natural key of an order in the feed.
_ORDER_COLUMNS = ["product_id", "order_date_id", "total_amount"]

_DATE_COLUMNS = ("order_date", "shipment_date")


def load_warehouse(
    sales_feed: DataFrame,
    party_feed: DataFrame,
    load_time: datetime,
    location: str,
    seed: int = DEFAULT_SEED,
    *,
    calendar_from: Sequence[str] = _DATE_COLUMNS,
) -> Store:
    """Load the staged text feeds into the warehouse at ``location`` and publish atomically.

    With ``calendar_from=["order_date"]``, shipments on dates with no orders are excluded.
    """
    store = Store(sales_feed.sparkSession, location)
    make_load = partial(
        WarehouseLoad, seed=seed, load_time=load_time, calendar_from=calendar_from
    )
    load_records(store, sales_feed, party_feed, make_load)
    return store


def load_warehouse_from_csv(
    spark: SparkSession,
    sales_path: str,
    party_path: str,
    load_time: datetime,
    location: str,
    seed: int = DEFAULT_SEED,
) -> Store:
    """Load the warehouse like :func:`load_warehouse`, reading directly from CSV files."""
    store = Store(spark, location)
    make_load = partial(WarehouseLoad, seed=seed, load_time=load_time)
    load_new_csv_files(store, sales_path, party_path, make_load)
    return store


@dataclass(frozen=True)
class WarehouseLoad(FeedLoad):
    CATEGORIES = star.DIM_CATEGORY
    SUPPLIERS = star.DIM_SUPPLIER
    CUSTOMERS = star.DIM_CUSTOMER
    EMPLOYEES = star.DIM_EMPLOYEE
    PRODUCTS = star.DIM_PRODUCT
    INVENTORY = star.FACT_INVENTORY
    ORDERS = star.FACT_ORDERS
    ORDER_IDENTITY = _ORDER_COLUMNS

    load_time: datetime
    calendar_from: Sequence[str] = _DATE_COLUMNS

    def product_state(self) -> dict[str, Column]:
        return {**open_period_columns(lit(self.load_time)), "origin": lit("feed")}

    def product_keys(self) -> DataFrame:
        return build_product_key_lookup(self.run.read(star.DIM_PRODUCT), "product_name")

    def add_order_parents(self) -> None:
        run_in_parallel(
            self.run.spark,
            super().add_order_parents,
            lambda: add_dates(self.run, self.sales, *self.calendar_from),
        )

    def with_order_identity(self, orders: DataFrame) -> DataFrame:
        if "order_date_id" in orders.columns:
            return orders
        return with_date_id(self.run, orders, "order_date", keys_from=self.sales)

    def add_orders(self, orders: DataFrame) -> DataFrame:
        """Append all new orders under one random customer, as feed orders have no customer key."""
        dated_orders = self.with_order_identity(orders)
        new_orders = null_safe_anti_join(
            dated_orders, self.run.read(star.FACT_ORDERS), _ORDER_COLUMNS
        )
        facts = self.with_one_random(new_orders, star.DIM_CUSTOMER)
        return append_keyed(self.run, star.FACT_ORDERS, facts, _ORDER_COLUMNS)

    def add_shipments(self, shipments: DataFrame) -> DataFrame:
        """Append new shipment facts, skipping shipments that have no date yet."""
        dated_shipments = with_date_id(self.run, shipments, "shipment_date")
        facts = dated_shipments.select(
            "shipment_date", "status", "shipment_date_id", "order_id"
        )
        return append_missing(self.run, star.FACT_SHIPMENTS, facts)

"""Shared logic for loading the shop and the warehouse from the feeds.

Rows are deduplicated on each table's fields and appended only if not already stored, so repeated
or overlapping feeds create no duplicates. The feeds reference categories and products by name.
Names are not unique, so each name resolves to the row with the lowest id, which prevents join
fan-out.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starloom.concurrency import run_in_parallel
from starloom.model.table import Table
from starloom.operators.joins import lookup, null_safe_anti_join
from starloom.operators.keys import assign_parent_keys
from starloom.operators.picking import build_unique_lookup, sample_one_row
from starloom.operators.skew import detect_hot_keys
from starloom.plans.appending import append_distinct, append_keyed, append_missing
from starloom.scratch import materialize, materialize_if_large
from starloom.sources.store import Run

DEFAULT_SEED = 42

CUSTOMER_FIELDS = ("first_name", "last_name", "email", "phone", "address")
ORDER_FIELDS = ("order_date", "total_amount")
_SHIPMENT_FIELDS = ("shipment_date", "status")

# Maps sales feed columns to their target column names, where the two differ.
_SALES_COLUMN_RENAMES = {
    "product_price": "price",
    "product_stock_quantity": "stock_quantity",
    "inventory_quantity": "quantity",
    "inventory_location": "location",
    "order_total_amount": "total_amount",
    "shipment_status": "status",
}


def add_categories(run: Run, table: Table, sales: DataFrame) -> DataFrame:
    return append_distinct(
        run, table, sales.select("category_name", "category_description")
    )


def add_suppliers(run: Run, table: Table, parties: DataFrame) -> DataFrame:
    select_exprs = ("supplier_name", "supplier_contact_info AS contact_info", "country")
    return append_distinct(run, table, parties.selectExpr(*select_exprs))


def add_customers(run: Run, table: Table, parties: DataFrame) -> DataFrame:
    return append_distinct(run, table, parties.select(*CUSTOMER_FIELDS))


def add_employees(run: Run, table: Table, parties: DataFrame) -> DataFrame:
    employees = parties.selectExpr(
        "employee_name AS first_name",
        "employee_surname AS last_name",
        "role",
        "employee_contact_info AS contact_info",
    )
    return append_distinct(run, table, employees)


@dataclass(frozen=True)
class FeedLoad(ABC):
    """Base class for loading one run's validated, typed feed records into tables.

    Subclasses define the target tables and how orders and shipments are written.
    """

    CATEGORIES: ClassVar[Table]
    SUPPLIERS: ClassVar[Table]
    CUSTOMERS: ClassVar[Table]
    EMPLOYEES: ClassVar[Table]
    PRODUCTS: ClassVar[Table]
    INVENTORY: ClassVar[Table]
    ORDERS: ClassVar[Table]
    # Columns that uniquely identify an order in the feed.
    ORDER_IDENTITY: ClassVar[list[str]]

    run: Run
    sales: DataFrame
    parties: DataFrame
    seed: int

    def add_all(self) -> None:
        """Load all tables in dependency order."""
        run_in_parallel(
            self.run.spark,
            self.add_catalogue,
            self.add_order_parents,
            lambda: add_employees(self.run, self.EMPLOYEES, self.parties),
        )
        run_in_parallel(
            self.run.spark, self.add_orders_and_shipments, self.add_inventory
        )

    def has_stored_parties(self) -> bool:
        """Return whether a supplier exists for new products and a customer for new orders."""
        return not any(
            self.run.read(table).isEmpty() for table in (self.SUPPLIERS, self.CUSTOMERS)
        )

    def add_catalogue(self) -> DataFrame:
        """Load categories, suppliers and products, and return the inserted products.

        The feeds don't link products to suppliers, so all new products share one random supplier.
        """
        run = self.run
        run_in_parallel(
            run.spark,
            lambda: add_categories(run, self.CATEGORIES, self.sales),
            lambda: add_suppliers(run, self.SUPPLIERS, self.parties),
        )
        sales = self.sales.withColumnsRenamed(_SALES_COLUMN_RENAMES)
        product_columns = [
            name for name in self.PRODUCTS.columns if name in sales.columns
        ]
        categories = build_unique_lookup(
            run.read(self.CATEGORIES), "category_name", "category_id"
        )
        incoming = _resolve_keys(sales, "category_name", product_columns, categories)
        products = null_safe_anti_join(
            incoming, run.read(self.PRODUCTS), incoming.columns
        )
        with_supplier = self.with_one_random(products, self.SUPPLIERS).withColumns(
            self.product_state()
        )
        return append_keyed(run, self.PRODUCTS, with_supplier, incoming.columns)

    def add_inventory(self) -> DataFrame:
        inventory = self.per_product("quantity", "location")
        return append_missing(
            self.run, self.INVENTORY, inventory.drop("product_scd_id")
        )

    def add_orders_and_shipments(self) -> tuple[DataFrame, DataFrame]:
        """Load orders and shipments from the same records, resolving product and order keys once."""
        records = materialize(self._with_order_ids(), "shipments")
        orders = self.add_orders(
            records.where("is_first").drop("is_first", *_SHIPMENT_FIELDS)
        )
        shipments = records.select(*_SHIPMENT_FIELDS, "order_id")
        if orders.isEmpty():
            # New orders are not stored without a customer, so defer their shipments too.
            max_order_id = self.run.last_keys(self.ORDERS)["order_id"]
            shipments = shipments.where(col("order_id") <= max_order_id)
        return orders, self.add_shipments(shipments)

    def _with_order_ids(self) -> DataFrame:
        """Return the distinct shipments with their existing or newly assigned ``order_id``."""
        run, key_columns = self.run, self.ORDER_IDENTITY
        sales = self.sales.withColumnsRenamed(_SALES_COLUMN_RENAMES)
        records = sales.select("product_name", *ORDER_FIELDS, *_SHIPMENT_FIELDS)
        # Key assignment also deduplicates, but would send all duplicates of a hot key to one task.
        if detect_hot_keys(records, ["product_name", *ORDER_FIELDS]):
            records = records.distinct()
        resolved = lookup(records, self.product_keys(), "product_name", keys_from=sales)
        records = self.with_order_identity(resolved.drop("product_name"))
        if run.holds(self.ORDERS):
            existing_orders = build_unique_lookup(
                run.read(self.ORDERS), key_columns, "order_id"
            )
            records = lookup(
                materialize_if_large(records), existing_orders, key_columns, "left"
            )
        else:
            records = records.withColumn("order_id", lit(None).cast("bigint"))
        max_order_id = run.last_keys(self.ORDERS)["order_id"]
        return assign_parent_keys(
            records, "order_id", key_columns, _SHIPMENT_FIELDS, max_order_id
        )

    def per_product(self, *fields: str) -> DataFrame:
        """Return the distinct values of the given sales ``fields`` with their product keys."""
        sales = self.sales.withColumnsRenamed(_SALES_COLUMN_RENAMES)
        return _resolve_keys(sales, "product_name", fields, self.product_keys())

    def add_order_parents(self) -> None:
        """Load the tables that orders reference, except products."""
        add_customers(self.run, self.CUSTOMERS, self.parties)

    def with_order_identity(self, orders: DataFrame) -> DataFrame:
        """Add any ``ORDER_IDENTITY`` columns that the feed does not provide."""
        return orders

    @abstractmethod
    def add_orders(self, orders: DataFrame) -> DataFrame:
        """Append the new rows of the deduplicated ``orders`` and return them as stored."""

    @abstractmethod
    def add_shipments(self, shipments: DataFrame) -> DataFrame:
        """Append and return the new rows of the deduplicated ``shipments`` (with ``order_id``)."""

    def product_state(self) -> dict[str, Column]:
        """Return initial values for the product columns that the feeds do not provide."""
        return {}

    def product_keys(self) -> DataFrame:
        """Return a lookup from product name to the product keys that facts reference."""
        return build_unique_lookup(
            self.run.read(self.PRODUCTS), "product_name", "product_id"
        )

    def with_one_random(self, df: DataFrame, table: Table) -> DataFrame:
        """Assign all rows the same random key from ``table``, or return no rows if it is empty."""
        sampled_row = sample_one_row(
            self.run.read(table).select(table.key), [table.key], self.seed
        )
        if sampled_row is None:
            return df.limit(0).withColumn(table.key, lit(None))
        return df.withColumn(table.key, lit(sampled_row[0]))


def _resolve_keys(
    df: DataFrame, join_key: str, fields: Sequence[str], key_lookup: DataFrame
) -> DataFrame:
    """Replace ``join_key`` with its surrogate keys, deduplicating first to reduce the join input."""
    deduplicated = df.select(join_key, *fields).distinct()
    return lookup(deduplicated, key_lookup, join_key, keys_from=df).drop(join_key)

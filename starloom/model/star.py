"""The warehouse's star schema: six dimensions and three fact tables.

Warehouse surrogate keys are independent of the shop's ids. Rows loaded from the shop store their
source id in a ``src_`` column, which is null for rows loaded from the feeds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from starloom.model import shop
from starloom.model.table import MONEY, Field, Table, foreign_key, serial, text

# Sentinel end date for current versions.
OPEN_END_TIMESTAMP = datetime(9999, 12, 31, tzinfo=timezone.utc)

SOURCE_PREFIX = "src_"

# The number of the release that inserted the fact row.
_LOAD_RUN_FIELD = Field("load_run", "int", required=True)


def source_id_column(table: Table) -> str:
    """Return the column of a warehouse table that stores each row's own source id."""
    return next(name for name in table.columns if name.startswith(SOURCE_PREFIX))


def shop_id_column(source_column: str) -> str:
    """Return the shop column name that corresponds to a ``src_`` column."""
    return source_column.removeprefix(SOURCE_PREFIX)


def _source_id_field(shop_table: Table) -> Field:
    return Field(f"{SOURCE_PREFIX}{shop_table.key}", "bigint")


def _build_dimension(name: str, shop_table: Table) -> Table:
    return Table(
        name, (*shop_table.fields, _source_id_field(shop_table)), shop_table.natural_key
    )


DIM_CATEGORY = _build_dimension("dim_category", shop.CATEGORIES)
DIM_SUPPLIER = _build_dimension("dim_supplier", shop.SUPPLIERS)
DIM_CUSTOMER = _build_dimension("dim_customer", shop.CUSTOMERS)
DIM_EMPLOYEE = _build_dimension("dim_employee", shop.EMPLOYEES)

# SCD Type 2: a version is valid from start_date (inclusive) to end_date (exclusive). product_id is
# shared by all versions of a product; product_scd_id identifies a single version.
PRODUCT_VERSIONS = Table(
    "product_versions",
    (
        serial("product_scd_id"),
        serial("product_id"),
        foreign_key("category_id", "dim_category"),
        foreign_key("supplier_id", "dim_supplier"),
        text("product_name", 64, required=True),
        text("product_description"),
        Field("price", MONEY, required=True),
        Field("start_date", "timestamp"),
        Field("end_date", "timestamp"),
        Field("current_flag", "boolean", default=True),
    ),
    natural_key="product_name",
)

# origin and origin_id record what created a version, e.g. 'update' and the update's id.
# Closed versions are immutable, so clustering them into separate files avoids rewriting them.
DIM_PRODUCT = Table(
    "dim_product",
    (
        *PRODUCT_VERSIONS.fields,
        _source_id_field(shop.PRODUCTS),
        text("origin"),
        Field("origin_id", "bigint"),
    ),
    natural_key="product_name",
    clustered_by=("current_flag",),
)

DIM_DATE = Table(
    "dim_date",
    (
        serial("date_id"),
        Field("date", "date", required=True),
        Field("day", "int"),
        Field("month", "int"),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("week_of_year", "int"),
    ),
    natural_key="date",
)

# product_scd_id is the version that was current when the order was loaded. Date keys are not
# chronological, so fact tables also store the date itself and are clustered by it.
FACT_ORDERS = Table(
    "fact_orders",
    (
        serial("order_id"),
        foreign_key("customer_id", "dim_customer"),
        foreign_key("product_id", "dim_product"),
        Field("product_scd_id", "bigint", references="dim_product"),
        foreign_key("order_date_id", "dim_date", "date_id"),
        Field("order_date", "date", required=True),
        Field("total_amount", MONEY, required=True),
        _source_id_field(shop.ORDERS),
        _source_id_field(shop.CUSTOMERS),
        _source_id_field(shop.PRODUCTS),
        _LOAD_RUN_FIELD,
    ),
    clustered_by=("order_date",),
)

FACT_SHIPMENTS = Table(
    "fact_shipments",
    (
        serial("shipment_id"),
        foreign_key("order_id", "fact_orders"),
        foreign_key("shipment_date_id", "dim_date", "date_id"),
        Field("shipment_date", "date", required=True),
        text("status", 32, required=True),
        _source_id_field(shop.SHIPMENTS),
        _LOAD_RUN_FIELD,
    ),
    clustered_by=("shipment_date",),
)

FACT_INVENTORY = Table(
    "fact_inventory",
    (
        serial("inventory_id"),
        foreign_key("product_id", "dim_product"),
        Field("quantity", "int", required=True),
        text("location", 64, required=True),
        _source_id_field(shop.INVENTORY),
        _source_id_field(shop.PRODUCTS),
        _LOAD_RUN_FIELD,
    ),
)

TABLES = (
    DIM_CATEGORY,
    DIM_SUPPLIER,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_DATE,
    FACT_ORDERS,
    FACT_SHIPMENTS,
    FACT_INVENTORY,
)

# The target warehouse table for each shop table in an incremental load.
SOURCE_TO_TARGET = {
    shop.CATEGORIES: DIM_CATEGORY,
    shop.SUPPLIERS: DIM_SUPPLIER,
    shop.CUSTOMERS: DIM_CUSTOMER,
    shop.EMPLOYEES: DIM_EMPLOYEE,
    shop.PRODUCTS: DIM_PRODUCT,
    shop.INVENTORY: FACT_INVENTORY,
    shop.ORDERS: FACT_ORDERS,
    shop.SHIPMENTS: FACT_SHIPMENTS,
}

# Maps each removed duplicate fact's source id to the surviving row's source id and surrogate key.
MERGED_FACTS = Table(
    "merged_facts",
    (
        text("table_name", required=True),
        Field("src_id", "bigint", required=True),
        Field("kept_src_id", "bigint", required=True),
        Field("kept_id", "bigint", required=True),
    ),
)

# The shop's change log. Each row is a full after-image; duplicate update ids are redeliveries.
PRODUCT_UPDATES = Table(
    "product_updates",
    (
        Field("update_id", "bigint", required=True),
        Field("product_id", "bigint", required=True),
        Field("category_id", "bigint", required=True),
        Field("supplier_id", "bigint", required=True),
        Field("price", MONEY, required=True),
        text("product_description"),
        Field("change_ts", "timestamp", required=True),
        Field("logged_ts", "timestamp", required=True),
    ),
)

# Price and description history, restated so that validity intervals have no gaps or overlaps.
PRICE_HISTORY = Table(
    "price_history",
    (
        Field("product_id", "bigint", required=True),
        Field("version_no", "int", required=True),
        Field("price", MONEY, required=True),
        text("product_description"),
        Field("start_date", "timestamp", required=True),
        Field("end_date", "timestamp", required=True),
        Field("current_flag", "boolean", required=True),
    ),
)

"""The shop's eight normalized tables."""

from __future__ import annotations

from starloom.model.table import MONEY, Field, Table, foreign_key, serial, text

CATEGORIES = Table(
    "categories",
    (
        serial("category_id"),
        text("category_name", 64, required=True),
        text("category_description"),
    ),
    natural_key="category_name",
)

SUPPLIERS = Table(
    "suppliers",
    (
        serial("supplier_id"),
        text("supplier_name", 64, required=True),
        text("contact_info", 64),
        text("country", 64),
    ),
    natural_key="supplier_name",
)

CUSTOMERS = Table(
    "customers",
    (
        serial("customer_id"),
        text("first_name", 32, required=True),
        text("last_name", 32, required=True),
        text("email", 64, required=True),
        text("phone", 32),
        text("address", 64),
    ),
    natural_key="email",
)

EMPLOYEES = Table(
    "employees",
    (
        serial("employee_id"),
        text("first_name", 32, required=True),
        text("last_name", 32, required=True),
        text("role", 32, required=True),
        text("contact_info", 64),
    ),
    natural_key="contact_info",
)

PRODUCTS = Table(
    "products",
    (
        serial("product_id"),
        foreign_key("category_id", "categories"),
        foreign_key("supplier_id", "suppliers"),
        text("product_name", 64, required=True),
        text("product_description"),
        Field("price", MONEY, required=True),
        Field("stock_quantity", "int", required=True),
    ),
    natural_key="product_name",
)

INVENTORY = Table(
    "inventory",
    (
        serial("inventory_id"),
        foreign_key("product_id", "products"),
        Field("quantity", "int", required=True),
        text("location", 64, required=True),
    ),
)

ORDERS = Table(
    "orders",
    (
        serial("order_id"),
        foreign_key("customer_id", "customers"),
        foreign_key("product_id", "products"),
        Field("order_date", "date", required=True),
        Field("total_amount", MONEY, required=True),
    ),
)

SHIPMENTS = Table(
    "shipments",
    (
        serial("shipment_id"),
        foreign_key("order_id", "orders"),
        Field("shipment_date", "date"),
        text("status", 32, required=True),
    ),
)

TABLES = (
    CATEGORIES,
    SUPPLIERS,
    CUSTOMERS,
    EMPLOYEES,
    PRODUCTS,
    INVENTORY,
    ORDERS,
    SHIPMENTS,
)


def get_parent_tables(table: Table) -> list[Table]:
    """Return the tables referenced by the foreign keys of ``table``, in column order."""
    by_name = {parent.name: parent for parent in TABLES}
    return [by_name[field.references] for field in table.foreign_keys]

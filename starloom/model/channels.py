"""Schemas for sales channels other than the shop. Read by reports and models, but not by loads."""

from __future__ import annotations

from starloom.model import shop
from starloom.model.table import Table, serial, text

# Orders placed on a marketplace, with the shop's customer and product ids.
MARKETPLACE_ORDERS = Table("marketplace_orders", shop.ORDERS.fields)

# Contact details entered by buyers who ordered without logging in.
GUEST_CHECKOUTS = Table(
    "guest_checkouts",
    (
        serial("checkout_id"),
        text("first_name", 32, required=True),
        text("last_name", 32, required=True),
        text("email", 64),
        text("phone", 32),
        text("address", 64),
    ),
)

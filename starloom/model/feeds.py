"""Schemas for the two wide CSV feeds, each with twelve fields listed in file order."""

from __future__ import annotations

from dataclasses import dataclass

from starloom.model.table import MONEY, Field, Table, text

# Source position of a record. The header is line 1, and a multiline record counts as one line.
POSITION_FIELDS = (
    text("file_name", required=True),
    Field("line_no", "bigint", required=True),
)

PROBLEMS_TYPE = "array<struct<column_name:string,raw_value:string,reason:string>>"


@dataclass(frozen=True)
class Feed:
    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def as_text(self) -> Table:
        """The table of raw records, with every feed field as a nullable string."""
        return Table(f"{self.name}_feed", (*POSITION_FIELDS, *map(text, self.columns)))

    @property
    def as_typed(self) -> Table:
        """The table of valid records, cleaned and typed for loading."""
        return Table(f"{self.name}_records", (*POSITION_FIELDS, *self.fields))

    @property
    def rejects(self) -> Table:
        """The quarantine table: full raw records with all their validation errors."""
        problems = Field("problems", PROBLEMS_TYPE, required=True)
        return Table(f"{self.name}_rejects", (*self.as_text.fields, problems))


SALES = Feed(
    "sales",
    (
        text("category_name", 64, required=True),
        text("category_description"),
        text("product_name", 64, required=True),
        text("product_description"),
        Field("product_price", MONEY, required=True),
        Field("product_stock_quantity", "int", required=True),
        Field("inventory_quantity", "int", required=True),
        text("inventory_location", 64, required=True),
        Field("order_date", "date", required=True),
        Field("order_total_amount", MONEY, required=True),
        Field("shipment_date", "date"),
        text("shipment_status", 32, required=True),
    ),
)

PARTIES = Feed(
    "party",
    (
        text("first_name", 32, required=True),
        text("last_name", 32, required=True),
        text("email", 64, required=True),
        text("phone", 32),
        text("address", 64),
        text("supplier_name", 64, required=True),
        text("supplier_contact_info", 64),
        text("country", 64),
        text("employee_name", 32, required=True),
        text("employee_surname", 32, required=True),
        text("role", 32, required=True),
        text("employee_contact_info", 64),
    ),
)

FEEDS = (SALES, PARTIES)

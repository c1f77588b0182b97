"""Aggregation and bucketing of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, lit, log2

from starloom.model.table import MONEY_TOTAL


def sum_money(amount: Column | str) -> Column:
    """Return the sum as ``decimal(20,2)``, even when the amounts are already aggregated."""
    return F.sum(amount).cast(MONEY_TOTAL)


def price_band(price: Column | str) -> Column:
    """Return the log2 bucket of a price. Prices below 2 fall in bucket 0."""
    return floor(log2(greatest(price, lit(1))))

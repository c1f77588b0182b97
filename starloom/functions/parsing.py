"""Strict parsers for numbers and dates in the feeds. Each returns null for invalid input.

Spark's casts alone are too lenient: they accept ``1e3`` as money and ignore tabs and line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, replace, substring_index, when

from starloom.model.table import MONEY

_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_money(text: Column) -> Column:
    """Parse a plain decimal as ``decimal(10,2)``, rounding half away from zero; null on overflow."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(MONEY))


def parse_int(text: Column) -> Column:
    """Parse a signed 32-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid M/d/yyyy date, regardless of the session's time zone and parser policy."""
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_month_day = concat_ws("-", substring_index(text, "/", -1), month_day)
    return when(text.rlike(_MONTH_DAY_YEAR_PATTERN), year_month_day.try_cast("date"))

"""Calendar attributes and conversions that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_sub,
    dayofmonth,
    lit,
    month,
    pmod,
    quarter,
    unix_micros,
    weekday,
    weekofyear,
    year,
)

_MICROS_PER_DAY = 86_400_000_000


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the calendar day, month, year and quarter, and the ISO 8601 week number.

    The year is the calendar year, not the ISO year: 2024-12-30 has year 2024 and week 1.
    """
    return {
        "day": dayofmonth(date_col),
        "month": month(date_col),
        "year": year(date_col),
        "quarter": quarter(date_col),
        "week_of_year": weekofyear(date_col),
    }


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return date_sub(date_col, weekday(date_col))


def iso_year(date_col: Column | str) -> Column:
    """Return the ISO 8601 week-based year, which is the year of that week's Thursday."""
    return year(date_add(week_start(date_col), 3))


def ceil_to_epoch_day(timestamp_col: Column | str) -> Column:
    """Return the first midnight UTC at or after a timestamp, in epoch days like ``unix_date``."""
    micros = unix_micros(timestamp_col)
    rounded_up = micros + pmod(-micros, lit(_MICROS_PER_DAY))
    return call_function("div", rounded_up, lit(_MICROS_PER_DAY)).cast("int")

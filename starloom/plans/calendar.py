"""The date dimension, which contains exactly the dates referenced by facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from starloom.functions.dates import calendar_attributes
from starloom.model.star import DIM_DATE
from starloom.operators.joins import lookup, null_safe_anti_join
from starloom.plans.appending import append_keyed
from starloom.sources.store import Release, Run


def add_dates(run: Run, rows: DataFrame, *date_columns: str) -> DataFrame:
    """Append the dates in ``date_columns`` that are missing from the date dimension."""
    dates = rows.select(explode(array(*date_columns)).alias("date")).dropna()
    missing_dates = null_safe_anti_join(dates.distinct(), run.read(DIM_DATE), ["date"])
    return append_keyed(
        run, DIM_DATE, missing_dates.withColumns(calendar_attributes("date")), ["date"]
    )


def with_date_id(
    release: Release, rows: DataFrame, column: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add ``<column>_id`` for the date ``column``. Rows without a matching date are dropped."""
    return lookup(rows, _read_date_lookup(release, column), column, keys_from=keys_from)


def with_date(
    release: Release, rows: DataFrame, column: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Set ``column`` by looking up ``<column>_id`` in the date dimension."""
    return lookup(
        rows.drop(column),
        _read_date_lookup(release, column),
        f"{column}_id",
        keys_from=keys_from,
    )


def _read_date_lookup(release: Release, column: str) -> DataFrame:
    return release.read(DIM_DATE).selectExpr(
        f"date AS {column}", f"date_id AS {column}_id"
    )

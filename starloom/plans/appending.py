"""Steps shared by every load: identify new rows and append them with surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.model.table import Table
from starloom.operators.joins import null_safe_anti_join
from starloom.operators.keys import unique_key_offset, with_dense_key
from starloom.operators.sizes import is_small
from starloom.scratch import materialize
from starloom.sources.store import Run


def append_keyed(
    run: Run, table: Table, rows: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Append ``rows`` with surrogate keys above the table's maximum, and return the stored rows.

    ``key_columns`` must uniquely identify each row. The generated keys have gaps but are
    deterministic. Serial columns already present in ``rows`` are preserved.
    """
    last_keys = run.last_keys(table)
    new_keys = {
        name: col("_offset") + last_keys[name]
        for name in last_keys
        if name not in rows.columns
    }
    keyed_rows = rows.withColumns(
        {"_offset": unique_key_offset(key_columns), "load_run": lit(run.number)}
    )
    keyed_rows = keyed_rows.withColumns(new_keys)
    if table.date_column and not is_small(rows):
        keyed_rows = keyed_rows.orderBy(table.date_column, table.key)
    return run.append(table, keyed_rows)


def append_densely_keyed(
    run: Run, table: Table, rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`append_keyed`, but with consecutive keys by ``order_by``. Costs an extra pass."""
    keyed_rows = with_dense_key(
        rows, table.key, order_by, after=run.last_keys(table)[table.key]
    )
    return run.append(table, keyed_rows.withColumn("load_run", lit(run.number)))


def append_missing(run: Run, table: Table, rows: DataFrame) -> DataFrame:
    """Append the ``rows`` not yet stored, matching on all their columns. They must be distinct."""
    return append_keyed(
        run,
        table,
        null_safe_anti_join(rows, run.read(table), rows.columns),
        rows.columns,
    )


def append_distinct(run: Run, table: Table, rows: DataFrame) -> DataFrame:
    """Deduplicate ``rows`` and append those not already in the table."""
    return append_missing(run, table, rows.distinct())


def replace_if_changed(run: Run, table: Table, rows: DataFrame) -> None:
    """Overwrite the table with ``rows``, which must be distinct. Skip the write if unchanged."""
    if run.holds(table):
        rows = materialize(table.conform(rows), table.name)
        if (
            rows.union(run.read(table))
            .groupBy(table.columns)
            .count()
            .where("count = 1")
            .isEmpty()
        ):
            return
    run.replace(table, rows)

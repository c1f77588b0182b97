"""Quarantine shop rows that an incremental load skipped for invalid values or unresolved parents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnull,
    length,
    lit,
    struct,
    to_json,
    when,
)

from starloom.concurrency import parallel_map
from starloom.model import shop, star
from starloom.model.table import Field, Table, text
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup, anti_join_on_id
from starloom.plans.appending import replace_if_changed
from starloom.plans.key_maps import build_fact_key_map, build_key_map
from starloom.scratch import materialize
from starloom.sources.extracts import Extracts
from starloom.sources.store import Run

# ``record`` is the full shop row as JSON. ``reason`` is the first that applies of 'too_long',
# 'no_date', 'missing_parent' and 'held_parent'. ``column_name`` is the first column to fail it.
HELD_ROWS = Table(
    "held_rows",
    (
        text("table_name", required=True),
        Field("row_id", "bigint", required=True),
        text("reason", required=True),
        text("column_name", required=True),
        text("record", required=True),
    ),
)


def filter_valid_lengths(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows whose strings all fit their declared length, measured in code points."""
    return df.where(coalesce(*_length_violations(table), lit(None)).isNull())


def record_held_rows(run: Run, tables: Mapping[Table, DataFrame]) -> None:
    """Overwrite the quarantine table with the rows of the shop's ``tables`` not yet loaded."""
    held_dfs = parallel_map(
        run.spark, lambda table: _find_held_rows(run, table, tables), shop.TABLES
    )
    replace_if_changed(run, HELD_ROWS, union_all(held_dfs))


def _find_held_rows(
    run: Run, table: Table, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    target = star.SOURCE_TO_TARGET[table]
    existing = (
        run.read(target) if target.natural_key else build_fact_key_map(run, target)
    )
    loaded_ids = existing.select(
        col(star.source_id_column(target)).alias(table.key)
    ).distinct()
    df = unloaded = materialize(
        anti_join_on_id(tables[table], loaded_ids, table.key), "left-out"
    )

    parents = shop.get_parent_tables(table)
    for parent in parents:
        parent_status = _get_parent_load_status(run, parent, tables[parent], unloaded)
        df = lookup(df, parent_status, parent.key, "left", keys_from=unloaded)
    date_columns = [target.date_column] if target.date_column else []
    first_violation = coalesce(
        *_length_violations(table),
        *(_violation_when(isnull(name), "no_date", name) for name in date_columns),
        *(
            _violation_when(isnull(parent.name), "missing_parent", parent.key)
            for parent in parents
        ),
        *(
            _violation_when(~col(parent.name), "held_parent", parent.key)
            for parent in parents
        ),
    )
    return df.select(
        lit(Extracts.name_of(table)).alias("table_name"),
        col(table.key).alias("row_id"),
        inline(array_compact(array(first_violation))),
        to_json(struct(table.columns)).alias("record"),
    )


def _get_parent_load_status(
    run: Run, parent: Table, source_df: DataFrame, used_by: DataFrame
) -> DataFrame:
    """Return the parent's shop ids with a flag, named after the table, set if the id resolves."""
    target = star.SOURCE_TO_TARGET[parent]
    if target.natural_key:
        key_map = build_key_map(run, target, source_df, used_by=used_by)
    else:
        key_map = build_fact_key_map(run, target)
    resolved = key_map.select(
        col(key_map.columns[0]).alias(parent.key), lit(True).alias(parent.name)
    )
    return source_df.select(parent.key).join(resolved, parent.key, "left").fillna(False)


def _length_violations(table: Table) -> list[Column]:
    bounded_fields = [field for field in table.fields if field.length]
    return [
        _violation_when(length(f.name) > f.length, "too_long", f.name)
        for f in bounded_fields
    ]


def _violation_when(condition: Column, reason: str, column: str) -> Column:
    violation = struct(lit(reason).alias("reason"), lit(column).alias("column_name"))
    return when(condition, violation)

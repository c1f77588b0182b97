"""Data quality gate that prevents runs with constraint violations from being published."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from starloom.model.table import Table
from starloom.operators.bitmaps import bitmap_bit_mask, bitmap_word_index
from starloom.operators.frames import union_all
from starloom.operators.joins import prefilter_by_keys
from starloom.quality.constraints import (
    summarise_violations,
    value_violation_conditions,
    find_violations,
)
from starloom.sources.store import Run, Store


class _KeyColumn(NamedTuple):
    table: str
    column: str


class ConstraintError(ValueError):
    """Raised when a run violates table constraints. The run is not published."""

    def __init__(self, findings: list[Row]) -> None:
        self.findings = findings
        super().__init__(
            "; ".join(
                f"{finding.table_name}.{finding.column_name}: {finding.rule} in {finding.cases} cases, "
                f"such as row {finding.example_id}"
                for finding in findings
            )
        )


@contextmanager
def checked_run(store: Store, *, lengths: bool = False) -> Iterator[Run]:
    """Yield a run that is published only if it passes primary key, foreign key and not-null checks.

    Only rows written by the run are validated, so the cost scales with the load rather than the
    store. Feed loads also enable ``lengths``; the shop database enforces its own length limits.
    Foreign keys to tables outside the store cannot be checked.
    """
    with store.run() as run:
        yield run
        added_dfs = {
            table if lengths else table.without_lengths(): run.added(table)
            for table in run.written
            if table.key
        }
        if added_dfs and not _find_key_violations(run, added_dfs).isEmpty():
            stored_dfs = {name: run.read_named(name) for name in run.table_names}
            violations = union_all(
                find_violations(table, stored_dfs[table.name], stored_dfs)
                for table in added_dfs
            )
            raise ConstraintError(summarise_violations(violations).collect())


def _find_key_violations(run: Run, added_dfs: dict[Table, DataFrame]) -> DataFrame:
    """Return the bitmap words that contain an orphaned foreign key or a duplicate primary key.

    Each added row emits its own keys with ``holders = 1`` and its foreign keys with
    ``holders = 0``. A row with an invalid value emits a reference to a nonexistent sentinel key.
    One scan per table and one aggregation therefore check all constraints. With partial
    aggregation, a key referenced by millions of fact rows is shuffled only once per task, packed
    into one bitmap word with adjacent key values.
    """
    primary_keys = [_KeyColumn(table.name, table.key) for table in added_dfs]
    references = {table: _get_referenced_keys(table, run) for table in added_dfs}
    keys = list(
        dict.fromkeys(
            [
                *primary_keys,
                *(k for targets in references.values() for k in targets.values()),
            ]
        )
    )

    def build_added_key_entries(table: Table) -> DataFrame:
        entries = [
            *(
                f"{index}, {key.column}, 1"
                for index, key in enumerate(keys)
                if key.table == table.name
            ),
            *(
                f"{keys.index(key)}, {column}, 0"
                for column, key in references[table].items()
            ),
            f"-1, IF({' OR '.join(value_violation_conditions(table).values())}, 0L, NULL), 0",
        ]
        stack_expr = (
            f"stack({len(entries)}, {', '.join(entries)}) AS (key, value, holders)"
        )
        return added_dfs[table].selectExpr(stack_expr)

    def build_existing_key_entries(key: _KeyColumn) -> DataFrame:
        incoming_values = union_all(
            df.selectExpr(f"{column} AS value")
            for (table, df), primary_key in zip(added_dfs.items(), primary_keys)
            for column, target in {table.key: primary_key, **references[table]}.items()
            if target == key
        )
        entry_exprs = (
            f"{keys.index(key)} AS key",
            f"{key.column} AS value",
            "1 AS holders",
        )
        return prefilter_by_keys(
            run.earlier(key.table).selectExpr(*entry_exprs), incoming_values, "value"
        )

    existing_keys = [key for key in keys if run.continues(key.table)]
    bit_mask = bitmap_bit_mask("value")
    return (
        union_all(
            [
                *map(build_added_key_entries, added_dfs),
                *map(build_existing_key_entries, existing_keys),
            ]
        )
        .where("value IS NOT NULL")
        .groupBy("key", bitmap_word_index("value"))
        .agg(
            bit_or(bit_mask).alias("named"),
            bit_or(bit_mask * col("holders")).alias("held"),
            F.sum("holders").alias("holders"),
        )
        .where(
            f"named != held OR holders > bit_count(held) AND key < {len(primary_keys)}"
        )
    )


def _get_referenced_keys(table: Table, run: Run) -> dict[str, _KeyColumn]:
    return {
        field.name: _KeyColumn(field.references, field.parent_key)
        for field in table.foreign_keys
        if field.references in run.table_names
    }

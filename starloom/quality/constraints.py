"""Validate the primary key, not-null, length and foreign key constraints declared in the model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.model.table import Field, Table
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup


def find_violations(
    table: Table, df: DataFrame, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per violation, with ``table_name``, ``row_id``, ``column_name`` and ``rule``.

    The rules are 'missing', 'too_long', 'repeated_key' and 'no_parent'. ``parent_dfs`` maps
    referenced table names to DataFrames; foreign keys to any other table are not checked.
    """
    duplicate_keys = df.groupBy(table.key).count().where("count > 1")
    violation_dfs = [
        _find_value_violations(table, df),
        duplicate_keys.selectExpr(
            table.key, *_rule_label_exprs(table.key, "repeated_key")
        ),
    ]
    for field in table.foreign_keys:
        if field.references in parent_dfs:
            orphans = find_orphans(table, df, field, parent_dfs[field.references])
            violation_dfs.append(
                orphans.selectExpr(
                    table.key, *_rule_label_exprs(field.name, "no_parent")
                )
            )
    return union_all(violation_dfs).selectExpr(
        f"'{table.name}' AS table_name", f"{table.key} AS row_id", "column_name", "rule"
    )


def summarise_violations(violations: DataFrame) -> DataFrame:
    """Count :func:`find_violations` results by table, column and rule, with an example row ID."""
    return violations.groupBy("table_name", "column_name", "rule").agg(
        count("*").alias("cases"), F.min("row_id").alias("example_id")
    )


def value_violation_conditions(table: Table) -> dict[tuple[str, str], str]:
    """Return SQL predicates matching not-null and length violations, keyed by (column, rule)."""
    conditions = {}
    for field in table.fields:
        if field.required:
            conditions[field.name, "missing"] = f"{field.name} IS NULL"
        if field.length:
            conditions[field.name, "too_long"] = (
                f"length({field.name}) > {field.length}"
            )
    return conditions


def find_orphans(
    table: Table, df: DataFrame, field: Field, parent_df: DataFrame
) -> DataFrame:
    """Return the key and ``field`` of rows whose non-null foreign key is not in ``parent_df``."""
    child_keys = df.select(table.key, field.name).dropna(subset=field.name)
    parent_keys = parent_df.select(col(field.parent_key).alias(field.name))
    if field.parent_key != parent_df.columns[0]:
        parent_keys = parent_keys.distinct()
    return lookup(child_keys, parent_keys, field.name, "left_anti")


def _find_value_violations(table: Table, df: DataFrame) -> DataFrame:
    conditions = value_violation_conditions(table)
    label_exprs = [
        f"IF({condition}, ({', '.join(_rule_label_exprs(*rule))}), NULL)"
        for rule, condition in conditions.items()
    ]
    return df.where(" OR ".join(conditions.values())).selectExpr(
        table.key, f"inline(array_compact(array({', '.join(label_exprs)})))"
    )


def _rule_label_exprs(column_name: str, rule: str) -> tuple[str, str]:
    return f"'{column_name}' AS column_name", f"'{rule}' AS rule"

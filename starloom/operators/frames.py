"""Helpers for building DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    from_json,
    inline,
    lit,
    stack,
    struct,
    when,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projection's expressions, so they would
    be evaluated twice. Filters on the output of a generator are not pushed down.
    """
    if not columns:
        return df
    values = struct([value.alias(name) for name, value in columns.items()])
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(values)))


def explode_both_orderings(left: str, right: str) -> Column:
    """Return a generator expression that emits the rows (left, right) and (right, left)."""
    return stack(lit(2), left, right, right, left)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array([when(condition, label) for label, condition in conditions.items()])
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing all elements to the JVM in a single call."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of JSON-serializable values.

    Unlike with ``createDataFrame``, the planner knows it is small and no Python worker starts.
    """
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(rows, f"struct<{schema}>"))
    )

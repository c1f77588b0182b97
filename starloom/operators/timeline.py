"""Skew-tolerant window functions that don't require a hot key's rows to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from starloom.operators.skew import detect_hot_keys, key_hash, get_max_salt_buckets
from starloom.scratch import materialize

_SLICE_COLUMN = "_slice"
_UNSLICED_ID = -1


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key, in a sort order that has no ties.

    A hot key's rows are range-partitioned into consecutive slices. Windows run within a slice, and
    values from other slices are joined in from a summary with one row per hot key and slice. The
    summary is broadcast: it has at most ``MAX_HOT_KEYS`` plus ``get_max_salt_buckets`` rows.
    Without hot keys, every method uses a plain window. All methods share one shuffle.
    """

    rows: DataFrame
    key: str
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(cls, rows: DataFrame, key: str, order_by: Sequence[str]) -> Timeline:
        hot_keys = detect_hot_keys(rows, [key])
        unsliced_rows = rows.withColumn(_SLICE_COLUMN, lit(_UNSLICED_ID))
        if not hot_keys:
            return cls(unsliced_rows, key, tuple(order_by), sliced=False)
        is_hot = key_hash([key]).isin(list(hot_keys))
        num_slices = min(
            sum(hot_keys.values()), get_max_salt_buckets(rows.sparkSession)
        )
        repartitioned = rows.where(is_hot).repartitionByRange(
            num_slices, key, *order_by
        )
        sliced_rows = materialize(
            repartitioned.withColumn(_SLICE_COLUMN, spark_partition_id()), "slices"
        )
        return cls(
            unsliced_rows.where(~is_hot).unionByName(sliced_rows),
            key,
            tuple(order_by),
            sliced=True,
        )

    def where(self, condition: Column) -> Timeline:
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        return replace(self, rows=self.rows.withColumns(columns))

    def with_neighbours(self, *columns: str) -> Timeline:
        """Add ``previous`` and ``next`` structs with the lag and lead of the given columns.

        ``previous`` is null for a key's first row, and ``next`` for its last.
        """
        value_struct = struct(*columns)
        previous_value = lag(value_struct).over(self._within)
        next_value = lead(value_struct).over(self._within)
        rows = self.rows.withColumns({"previous": previous_value, "next": next_value})
        if not self.sliced:
            return replace(self, rows=rows)
        sort_key = struct(*self.order)
        rows = self._joined_to_summary(
            rows,
            _before=lag(max_by(value_struct, sort_key)).over(self._across),
            _after=lead(min_by(value_struct, sort_key)).over(self._across),
        )
        neighbour_columns = {
            "previous": coalesce("previous", "_before"),
            "next": coalesce("next", "_after"),
        }
        return replace(
            self, rows=rows.withColumns(neighbour_columns).drop("_before", "_after")
        )

    def with_position(self, name: str) -> Timeline:
        """Add a 1-based row number within each key."""
        rows = self.rows.withColumn(
            name, row_number().over(self._within).cast("bigint")
        )
        if not self.sliced:
            return replace(self, rows=rows)
        preceding_slices = self._across.rowsBetween(Window.unboundedPreceding, -1)
        rows = self._joined_to_summary(
            rows, _earlier=F.sum(count("*")).over(preceding_slices)
        )
        position = col(name) + coalesce("_earlier", lit(0))
        return replace(self, rows=rows.withColumn(name, position).drop("_earlier"))

    def filled_forward(self, name: str) -> Timeline:
        """Forward-fill nulls in a column with the last non-null value for the same key."""
        running_window = self._within.rowsBetween(Window.unboundedPreceding, 0)
        rows = self.rows.withColumn(
            name, last(name, ignorenulls=True).over(running_window)
        )
        if not self.sliced:
            return replace(self, rows=rows)
        last_non_null = max_by(name, when(isnotnull(name), struct(*self.order)))
        preceding_slices = self._across.rowsBetween(Window.unboundedPreceding, -1)
        rows = self._joined_to_summary(
            rows, _earlier=last(last_non_null, ignorenulls=True).over(preceding_slices)
        )
        filled = rows.withColumn(name, coalesce(name, "_earlier"))
        return replace(self, rows=filled.drop("_earlier"))

    def select(self, *columns: Column | str) -> DataFrame:
        return self.rows.select(*columns)

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(self.key, _SLICE_COLUMN).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(_SLICE_COLUMN)

    def _joined_to_summary(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        summary = (
            self.rows.where(col(_SLICE_COLUMN) != _UNSLICED_ID)
            .groupBy(self.key, _SLICE_COLUMN)
            .agg(*[column.alias(name) for name, column in aggregates.items()])
        )
        return rows.join(broadcast(summary), [self.key, _SLICE_COLUMN], "left")

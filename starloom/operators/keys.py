"""Generate surrogate keys and ranks without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    get,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from starloom.operators.frames import any_of, array_literal
from starloom.operators.joins import lookup
from starloom.scratch import materialize

# Number of independently numbered hash buckets. Changing it changes the keys of new rows.
KEY_LANES = 65_536

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def unique_key_offset(key_columns: Sequence[str]) -> Column:
    """Return a unique positive offset per row. ``key_columns`` must uniquely identify each row.

    Rows are hashed into buckets and numbered within each; bucket ``n`` (1-based) assigns ``n``,
    ``n + KEY_LANES`` and so on. The buckets fill evenly, so a large load leaves few gaps.
    This takes one shuffle and a single pass, and depends only on the values, so offsets are
    deterministic across task retries and cluster sizes.
    """
    bucket = _lane(key_columns)
    return _offset(
        bucket, row_number().over(Window.partitionBy(bucket).orderBy(*key_columns))
    )


def assign_parent_keys(
    rows: DataFrame,
    name: str,
    key_columns: Sequence[str],
    detail_columns: Sequence[str],
    after: int,
) -> DataFrame:
    """Deduplicate on ``key_columns`` and ``detail_columns``, and fill null parent keys in ``name``.

    Rows with equal ``key_columns`` share a parent, whose key is ``after`` plus its
    :func:`unique_key_offset` among the new parents. ``is_first`` flags one row per new parent.
    Deduplication, key generation and key assignment share a single shuffle.
    """
    bucket_window = Window.partitionBy("_lane").orderBy(*key_columns, *detail_columns)

    def differs_from_previous(columns: Sequence[str]) -> Column:
        return any_of(
            ~col(column).eqNullSafe(lag(column).over(bucket_window))
            for column in columns
        )

    is_group_start = differs_from_previous(["_lane", *key_columns])
    flags = {
        "is_first": is_group_start & isnull(name),
        "_differs": is_group_start | differs_from_previous(detail_columns),
    }
    deduplicated = (
        rows.withColumn("_lane", _lane(key_columns))
        .withColumns(flags)
        .where("_differs")
    )
    parent_position = count_if("is_first").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    key = coalesce(name, _offset(col("_lane"), parent_position) + after)
    return deduplicated.withColumn(name, key).drop("_lane", "_differs")


def with_dense_key(
    rows: DataFrame, name: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Add consecutive keys from ``after + 1``, sorted by ``order_by``, which must have no ties."""
    return numbered(rows, name, order_by, after)[0]


def numbered(
    rows: DataFrame, name: str, order_by: Sequence[Column | str], after: int = 0
) -> tuple[DataFrame, int]:
    """Return the result of :func:`with_dense_key` and its row count.

    Each range partition is numbered locally, then offset by the row count of preceding partitions.
    Spark resamples range bounds on every execution, so the partitions are materialized in between.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_rows.withColumn(name, monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    counts_by_partition = dict(indexed.groupBy(partition_id).count().collect())
    row_counts = [
        counts_by_partition.get(index, 0)
        for index in range(max(counts_by_partition, default=0) + 1)
    ]
    start_keys = array_literal(
        list(accumulate(row_counts, initial=after + 1)), "bigint"
    )
    row_index = col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed.withColumn(name, get(start_keys, partition_id) + row_index), sum(
        row_counts
    )


def with_descending_rank(rows: DataFrame, name: str, value: str, key: str) -> DataFrame:
    """Rank rows by non-null ``value``, descending, with gaps after ties. ``key`` must be unique."""
    indexed = with_dense_key(rows, "_place", [desc(value), key])
    ranks = indexed.groupBy(value).agg(F.min("_place").alias(name))
    return lookup(indexed.drop("_place"), ranks, value).select(*rows.columns, name)


def _lane(key_columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*key_columns), lit(KEY_LANES))


def _offset(bucket: Column, position: Column) -> Column:
    return (position.cast("bigint") - 1) * KEY_LANES + bucket + 1

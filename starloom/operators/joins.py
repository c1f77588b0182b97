"""Joins that stay parallel when the join key is skewed.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and nothing downstream relies on their partitioning. A lookup against an aggregate, the usual case
in a load, doesn't qualify, so hot keys are salted here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from starloom.operators.frames import create_small_df
from starloom.operators.sizes import is_small, estimate_task_count
from starloom.operators.skew import (
    build_hot_key_table,
    detect_hot_keys,
    key_hash,
    get_max_salt_buckets,
)
from starloom.scratch import materialize

# Join types that evaluate each left row independently, so right rows can safely be replicated.
_LEFT_SIDED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# In a many-to-many join, keys with more rows than this are split into blocks.
BLOCK_ROWS = 500


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per key.

    A table known to be small is broadcast. Otherwise both sides are shuffled and the hot keys of
    ``rows`` are salted. For a small batch of rows, the table is first filtered to the batch's keys,
    so most of it is scanned but not shuffled.

    ``where`` is an additional join condition. If ``rows`` is expensive to compute, pass the
    DataFrame its join keys come from as ``keys_from`` to inspect the keys there instead.
    """
    if how not in _LEFT_SIDED_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LEFT_SIDED_JOIN_TYPES}, not {how!r}")
    join_keys = _as_list(on)
    key_source = rows if keys_from is None else keys_from
    if is_small(table):
        return _join(rows, broadcast(table), join_keys, how, where)
    if is_small(key_source):
        table = _semi_join_on_keys(table, key_source, join_keys)
    hot_keys = detect_hot_keys(key_source, join_keys)
    if not hot_keys:
        return _join(rows, table, join_keys, how, where)
    salt_counts = [
        {"_hash": hash_value, "_pieces": num_buckets}
        for hash_value, num_buckets in hot_keys.items()
    ]
    # Safe to broadcast: at most MAX_HOT_KEYS rows.
    hot_keys_df = broadcast(
        create_small_df(rows.sparkSession, salt_counts, "_hash bigint, _pieces bigint")
    )
    rows, table = _salt_join_inputs(rows, table, join_keys, hot_keys_df)
    return _join(rows, table, [*join_keys, "_salt"], how, where).drop("_salt")


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join.

    Hot keys are split into blocks that are joined in separate tasks.
    """
    join_keys = _as_list(on)
    num_partitions = estimate_task_count(left)
    if is_small(right):
        repartitioned = left.repartition(num_partitions, *left.columns)
        return _join(repartitioned, broadcast(right), join_keys, "inner", where)
    hot_keys_df = materialize(
        build_hot_key_table(left, join_keys, BLOCK_ROWS), "crowded-keys"
    )
    if not hot_keys_df.isEmpty():
        left, right = _salt_join_inputs(left, right, join_keys, hot_keys_df)
        join_keys = [*join_keys, "_salt"]
    left = left.repartition(num_partitions, *join_keys)
    right = right.repartition(num_partitions, *join_keys)
    return _join(left, right.hint("merge"), join_keys, "inner", where).drop("_salt")


def null_safe_anti_join(
    rows: DataFrame, existing: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no null-safe match in ``existing`` on ``key_columns``.

    ``key_columns`` must uniquely identify each row of ``rows``.
    """
    key_struct = struct(*key_columns).alias("_identity")
    incoming = rows.select("*", key_struct)
    existing_keys = existing.select(key_struct)
    if not is_small(existing_keys) and is_small(rows):
        existing_keys = _semi_join_on_keys(existing_keys, incoming, ["_identity"])
    return incoming.join(existing_keys.distinct(), "_identity", "left_anti").drop(
        "_identity"
    )


def anti_join_on_id(rows: DataFrame, existing: DataFrame, column: str) -> DataFrame:
    """Return the ``rows`` whose id is not in ``existing``. Non-null ids are unique on both sides."""
    return rows.join(
        prefilter_by_keys(existing.select(column), rows, column), column, "left_anti"
    )


def prefilter_by_keys(existing: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Filter ``existing`` to a superset of the matches for ``rows`` on ``column``, without a shuffle."""
    if is_small(existing):
        return existing
    pruned = prune_by_key_range(existing, rows, column)
    return _semi_join_on_keys(pruned, rows, [column]) if is_small(rows) else pruned


def prune_by_key_range(existing: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Filter ``existing``, unless it is small, to the min/max range of ``column`` in ``rows``.

    The filter is pushed down to the scan. If ids increase over time, Parquet statistics then let a
    new batch skip old files.
    """
    if is_small(existing):
        return existing
    # Collect the bounds as strings, because PySpark cannot round-trip every valid date.
    (bounds,) = rows.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).collect()
    low, high = (lit(bound).cast(rows.schema[column].dataType) for bound in bounds)
    return existing.where(col(column).between(low, high))


def _semi_join_on_keys(
    table: DataFrame, small_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    return table.join(small_df.select(*join_keys), join_keys, "left_semi")


def _salt_join_inputs(
    left: DataFrame, right: DataFrame, join_keys: list[str], hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key's left rows over salt buckets and replicate its right rows to all of them."""
    left_schema = left.schema.toNullable()
    join_key_hash = key_hash(
        [col(key).cast(left_schema[key].dataType) for key in join_keys]
    )
    num_buckets = least(
        coalesce("_pieces", lit(1)), lit(get_max_salt_buckets(left.sparkSession))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_hash", join_key_hash).join(
            hot_keys_df, "_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    # The salt is stable across task retries. Hashing two columns distinguishes most rows and still
    # lets the others be pruned; the partition id separates rows that are equal in both.
    salt_columns = [name for name in left.columns if name not in join_keys][:2]
    left_salt = pmod(F.hash(*salt_columns, spark_partition_id()), num_buckets)
    return (
        with_salt(left, when(num_buckets > 1, left_salt).otherwise(0)),
        with_salt(right, explode(sequence(lit(0), num_buckets - 1))),
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if where is None:
        return left.join(right, join_keys, how)
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    key_conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, where], how
    )
    return joined.drop(*right_aliases.values())


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)

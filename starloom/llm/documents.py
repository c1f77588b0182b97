"""Shared helpers for document tables, which have ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from starloom.operators.joins import lookup
from starloom.operators.sizes import get_shuffle_partitions
from starloom.scratch import materialize

# Per-row memory overhead on top of the text, so that groups of empty texts stay bounded.
_ROW_OVERHEAD_BYTES = 256

# Maximum number of 8-byte ids or hashes to broadcast. Broadcasting avoids shuffling the text.
MOST_BROADCAST_IDS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def null_to_empty(column: str) -> Column:
    return coalesce(column, lit("")).alias(column)


def estimate_row_bytes(text: str = "text") -> Column:
    return octet_length(null_to_empty(text)).cast("bigint") + _ROW_OVERHEAD_BYTES


def row_hash() -> Column:
    """Hash ``doc_id`` and ``text``, so rows with duplicate or null ids are distinguished by text."""
    return xxhash64(col("doc_id").cast("bigint"), null_to_empty("text")).alias(
        "row_hash"
    )


def compute_group_count(rows: DataFrame, size: Column | str, group_size: int) -> int:
    """Return the number of groups needed for ``size`` to total about ``group_size`` per group."""
    (total,) = rows.agg(F.sum(size)).first()
    return max(1, ceil((total or 0) / group_size))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce expensive work into too few tasks."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def exclude_ids(
    docs: DataFrame, join_key: Column, excluded_ids: DataFrame
) -> DataFrame:
    """Anti-join ``docs`` to the single-column ``excluded_ids`` on ``join_key``, keeping all columns."""
    ids = materialize(excluded_ids.toDF("id").distinct(), "dropped")
    keyed_docs = docs.select(join_key.alias("id"), struct("*").alias("row"))
    if ids.count() <= MOST_BROADCAST_IDS:
        return keyed_docs.join(broadcast(ids), "id", "left_anti").select("row.*")
    return lookup(keyed_docs, ids, "id", "left_anti").select("row.*")

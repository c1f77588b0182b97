"""Select one row from a group: the first, the last, or a seeded random sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, min_by, pmod, struct, xxhash64

from starloom.operators.joins import lookup
from starloom.operators.keys import numbered
from starloom.operators.skew import MAX_HOT_KEYS


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using partial aggregation before the shuffle."""
    value_struct = struct(*[name for name in rows.columns if name not in keys])
    last_row = max_by(value_struct, struct(*order_by)).alias("_last")
    return rows.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def build_unique_lookup(
    table: DataFrame, join_key: str | list[str], id_column: str, *extra_columns: str
) -> DataFrame:
    """Return the lowest ``id_column`` per ``join_key``, so that a lookup never duplicates rows.

    ``extra_columns`` are taken from the row with that id.
    """
    extra_aggregates = [
        min_by(column, id_column).alias(column) for column in extra_columns
    ]
    return table.groupBy(join_key).agg(
        F.min(id_column).alias(id_column), *extra_aggregates
    )


def sample_one_row(
    rows: DataFrame, key_columns: Sequence[str], seed: int
) -> Row | None:
    """Return one random row, or None if empty. Deterministic for the same seed and values."""
    return rows.orderBy(xxhash64(lit(seed), *key_columns), *key_columns).first()


def assign_random_candidates(
    rows: DataFrame,
    key_columns: Sequence[str],
    candidates: DataFrame,
    candidate_key: str,
    seed: int,
) -> DataFrame:
    """Join each row to one random candidate. The result is empty if there are no candidates.

    Sampling is uniform regardless of gaps in the unique ``candidate_key``. A row's assignment
    depends on the seed, its ``key_columns`` and the candidates, not on partitioning or row order.
    """
    indexed_candidates, num_candidates = numbered(
        candidates, "_ticket", [candidate_key], after=-1
    )
    candidate_index = pmod(
        xxhash64(lit(seed), *key_columns), lit(max(num_candidates, 1))
    )
    assigned = rows.withColumn("_ticket", candidate_index)
    # Sampling is uniform, so with many candidates there are no hot keys.
    join_fn = DataFrame.join if num_candidates > MAX_HOT_KEYS else lookup
    return join_fn(assigned, indexed_candidates, "_ticket").drop("_ticket")

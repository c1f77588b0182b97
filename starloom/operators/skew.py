"""Detect hot keys: skewed keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, count, desc, xxhash64

from starloom.operators.sizes import is_small, get_shuffle_partitions

# Session config: keys with more rows than this are spread across multiple tasks.
HOT_KEY_ROWS_CONF = "spark.starloom.hotKeyRows"

# Only the most frequent keys are split. Any other key has less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

# Expected number of sampled rows for a key exactly at the threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 50

# Up to this fraction of the broadcast threshold, processing the data in a single task is faster
# than running a job to check it for skew.
_SKEW_CHECK_MIN_FRACTION = 0.1


def key_hash(keys: Sequence[Column | str]) -> Column:
    return xxhash64(*keys)


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the :func:`key_hash` of each hot key to the number of salt buckets it needs.

    Row counts are estimated from a sample. They only affect how work is partitioned, so false
    negatives and false positives do not change the results.
    """
    if is_small(rows, _SKEW_CHECK_MIN_FRACTION):
        return {}
    threshold = _get_hot_key_threshold(rows.sparkSession)
    sorted_hot_keys = build_hot_key_table(rows, keys, threshold).orderBy(
        desc("_pieces"), "_hash"
    )
    return dict(sorted_hot_keys.limit(MAX_HOT_KEYS).collect())


def build_hot_key_table(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    """Return all hot keys as a DataFrame of ``_hash`` and ``_pieces`` (the salt bucket count).

    Unlike :func:`detect_hot_keys`, the result is not capped. Use it for work that is quadratic in
    a key's row count, where splitting only the most frequent keys is not enough.
    """
    sample_fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    return (
        rows.select(key_hash(keys).alias("_hash"))
        .sample(sample_fraction, seed=0)
        .groupBy("_hash")
        .agg(ceil(count("*") / (threshold * sample_fraction)).alias("_pieces"))
        .where("_pieces > 1")
    )


def get_max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket limit: several per shuffle partition, so that hot keys spread evenly."""
    return 4 * get_shuffle_partitions(spark)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row threshold. The default scales with the cluster to keep the sample small."""
    return int(
        spark.conf.get(HOT_KEY_ROWS_CONF, None)
        or max(5_000, 100 * get_shuffle_partitions(spark))
    )

"""Estimate DataFrame sizes from query plan statistics, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 256 << 10

# Larger inputs already have enough splits and are not repartitioned.
_MAX_REPARTITION_BYTES = 512 << 20


def is_small(rows: DataFrame, fraction: float = 1) -> bool:
    """Whether ``rows`` is within that ``share`` of ``spark.sql.autoBroadcastJoinThreshold``."""
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(rows) <= fraction * max(broadcast_threshold, 0)


def repartition_small_scan(scan: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a scan with far fewer splits than cores, to parallelize expensive work."""
    size_bytes = _estimate_size_bytes(scan)
    num_tasks = min(
        scan.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if (
        num_tasks < 4
        or size_bytes > _MAX_REPARTITION_BYTES
        or num_tasks < 4 * scan.rdd.getNumPartitions()
    ):
        return scan
    return scan.repartition(num_tasks, *key_columns)


def estimate_task_count(rows: DataFrame) -> int:
    """Return a task count for work that expands its input, where AQE would allocate too few."""
    spark = rows.sparkSession
    max_tasks = get_shuffle_partitions(spark)
    return (
        min(max_tasks, spark.sparkContext.defaultParallelism)
        if is_small(rows)
        else max_tasks
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``. For a scan it is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

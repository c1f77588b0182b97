"""Materialize intermediate tables to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starloom.files import HadoopFileSystem
from starloom.operators.sizes import is_small

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's subfolder of ``spark.checkpoint.dir``."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark)}/starloom-{app_id}/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a :func:`new_folder` that is deleted when the enclosing :func:`scratch_scope` exits.

    Outside a scope the folder is not deleted, because a lazy DataFrame may still read it.
    """
    folder = new_folder(spark, purpose)
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


def materialize(rows: DataFrame, purpose: str = "rows", **options: str) -> DataFrame:
    """Write ``rows`` to a :func:`scratch_folder` and return the written table.

    This truncates the lineage and freezes values that depend on partitioning. Unlike a checkpoint,
    it also gives the planner accurate size statistics and allows column pruning. ``options`` are
    passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, purpose)
    rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_if_large(rows: DataFrame, purpose: str = "rows") -> DataFrame:
    """Materialize ``rows`` unless the DataFrame is known to be small.

    Use this for DataFrames that are reused or are likely much smaller than the planner estimates.
    Those known to be small are cheaper to recompute than to write.
    """
    return rows if is_small(rows) else materialize(rows, purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created in the block and delete them on exit."""
    scoped_folders: list[str] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        fs = HadoopFileSystem(spark)
        for folder in scoped_folders:
            fs.remove(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="starloom-", ignore_cleanup_errors=True)

"""Read a directory of Parquet extracts, with one table per ``<name>.parquet``."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starloom.model import shop
from starloom.model.table import Table

# The as-of timestamp of the extracts. Jobs that read extracts use it as their load time.
SNAPSHOT_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


class Source(Protocol):
    """A table reader, such as :class:`Extracts`, a ``Database`` or a ``Store``."""

    def read(self, table: Table) -> DataFrame: ...


class Extracts:
    """Reads extracts with their declared schemas to avoid opening files for schema inference."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @staticmethod
    def name_of(table: Table) -> str:
        """Return the table's extract name, prefixed with ``shop_`` for shop tables."""
        return f"shop_{table.name}" if table in shop.TABLES else table.name

    def path_of(self, table: Table) -> str:
        return f"{self.folder}/{self.name_of(table)}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path_of(table))


def read_extracts(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    extracts = Extracts(spark, folder)
    return [extracts.read(table) for table in tables]

"""Stage CSV files as string columns, before any type casting or field validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, concat_ws, count, count_if, lit

from starloom.concurrency import run_in_parallel
from starloom.functions.text import trimmed
from starloom.model.feeds import POSITION_FIELDS
from starloom.model.table import Table, text
from starloom.scratch import materialize
from starloom.sources.csv import CORRUPT_RECORD_COLUMN, Delivery, malformed_reason
from starloom.sources.store import Store


def read_trimmed(delivery: Delivery, columns: Sequence[str]) -> DataFrame:
    """Read records and trim their fields. Fails on any record with the wrong field count."""
    error_message = concat_ws(", ", lit("Malformed CSV record"), "file_name", "line_no")
    well_formed_check = assert_true(
        col(CORRUPT_RECORD_COLUMN).isNull(), error_message
    ).isNull()
    return (
        delivery.read(columns)
        .where(well_formed_check)
        .select([trimmed(c).alias(c) for c in columns])
    )


def stage_text(
    store: Store, delivery: Delivery, table_name: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Write well-formed records to ``table_name`` and the rest to ``<table_name>_malformed``.

    A record is malformed if it has the wrong field count. It is stored with its raw text, its
    ``reason`` and any fields that could be parsed. Returns both tables as stored.
    """
    staging_table = Table(table_name, (*POSITION_FIELDS, *map(text, columns)))
    malformed_table = Table(
        f"{table_name}_malformed",
        (*staging_table.fields, text(CORRUPT_RECORD_COLUMN), text("reason")),
    )
    with store.run() as run:
        reason = malformed_reason(CORRUPT_RECORD_COLUMN, len(columns))
        records = materialize(
            delivery.read(columns).withColumn("reason", reason), "csv"
        )
        staged, malformed = run_in_parallel(
            store.spark,
            lambda: run.replace(
                staging_table, records.where(col(CORRUPT_RECORD_COLUMN).isNull())
            ),
            lambda: run.replace(
                malformed_table, records.where(col(CORRUPT_RECORD_COLUMN).isNotNull())
            ),
        )
    return staged, malformed


def summarise_record_widths(
    staged: DataFrame, malformed: DataFrame, group_by: str = "file_name"
) -> DataFrame:
    """Count the well-formed, too short and too long records written by :func:`stage_text`."""
    reason = col("reason")
    records = staged.select(group_by).unionByName(
        malformed.select(group_by, reason), allowMissingColumns=True
    )
    return records.groupBy(group_by).agg(
        count("*").alias("records"),
        count_if(reason.isNull()).alias("good"),
        count_if(reason == "too_short").alias("too_short"),
        count_if(reason == "too_long").alias("too_long"),
    )

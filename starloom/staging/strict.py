"""Strict loading: a file is rejected if any of its records is invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from starloom.model.feeds import Feed
from starloom.model.table import Field, Table, text
from starloom.operators.joins import lookup
from starloom.operators.picking import get_last_per_key
from starloom.sources.store import Release, Store
from starloom.staging.cleaning import validate_records

# One row per file validation. A rejected file may be corrected and resent under the same name.
FILE_OUTCOMES = Table(
    "file_outcomes",
    (
        text("file_name", required=True),
        Field("row_count", "bigint", required=True),
        Field("bad_rows", "bigint", required=True),
        Field("first_bad_line", "bigint"),
        Field("loaded", "boolean", required=True),
        Field("load_run", "int", required=True),
    ),
)


def load_files_strictly(store: Store, records: DataFrame, feed: Feed) -> None:
    """Write the typed records of every fully valid file, and record each file's outcome.

    Records and outcomes are published atomically and previously loaded files are skipped, so no
    file is ever loaded twice or partially.
    """
    with store.run() as run:
        loaded_files = run.read(FILE_OUTCOMES).where("loaded")
        by_file = validate_records(records, feed).groupBy("file_name")
        validation_results = by_file.agg(
            count("*").alias("row_count"),
            count_if("rejected").alias("bad_rows"),
            F.min(when(col("rejected"), col("line_no"))).alias("first_bad_line"),
            (count_if("rejected") == 0).alias("loaded"),
            lit(run.number).alias("load_run"),
        )
        outcomes = run.append(
            FILE_OUTCOMES,
            validation_results.join(loaded_files, "file_name", "left_anti"),
        )
        valid_files = outcomes.where("loaded").select("file_name")
        valid_records = lookup(records, valid_files, "file_name", "left_semi")
        run.append(feed.as_typed, validate_records(valid_records, feed))


def build_file_report(release: Release, feed: Feed) -> DataFrame:
    """Return each file's latest outcome and its row count in the stored table."""
    outcomes = get_last_per_key(
        release.read(FILE_OUTCOMES), ["file_name"], ["load_run"]
    )
    stored_counts = (
        release.read(feed.as_typed)
        .groupBy("file_name")
        .agg(count("*").alias("stored_rows"))
    )
    return (
        outcomes.drop("load_run")
        .join(stored_counts, "file_name", "left")
        .fillna({"stored_rows": 0})
    )

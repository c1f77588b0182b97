"""Ingest a delivery of both feeds: stage it, quarantine rejected records, and load the rest.

Ingestion is incremental. The store tracks fully loaded files and does not stage them again, so
each run over a growing directory processes only the new files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, lit, xxhash64

from starloom.concurrency import parallel_map, run_in_parallel
from starloom.model.feeds import PARTIES, SALES, Feed
from starloom.model.table import Field, Table, text
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup, null_safe_anti_join
from starloom.plans.feed_load import FeedLoad
from starloom.quality.gate import checked_run
from starloom.scratch import materialize
from starloom.sources.csv import Delivery
from starloom.sources.store import Run, Store
from starloom.staging.cleaning import StagedFeed, stage_records

# A file redelivered with a different fingerprint is a correction and is treated as new.
LOADED_FILES = Table(
    "loaded_files",
    (
        text("feed", required=True),
        text("file_name", required=True),
        Field("fingerprint", "bigint", required=True),
    ),
)

# Builds a FeedLoad from a run and its accepted sales and party records.
LoadFactory = Callable[[Run, DataFrame, DataFrame], FeedLoad]


class _FeedInput(NamedTuple):
    """A feed's file listing and a function that reads the records of a subset of those files."""

    files: DataFrame
    records_of: Callable[[DataFrame], DataFrame]


def load_new_csv_files(
    store: Store, sales_path: str, party_path: str, load_factory: LoadFactory
) -> None:
    """Load CSV files that are new or changed in size or modification time. Others are not opened."""

    def build_feed_input(feed: Feed, path: str) -> _FeedInput:
        files = Delivery.at(store.spark, path).files.select(
            "*",
            lit(feed.name).alias("feed"),
            col("path").alias("file_name"),
            xxhash64("length", "modificationTime").alias("fingerprint"),
        )
        return _FeedInput(
            files, lambda selected_files: Delivery(selected_files).read(feed.columns)
        )

    _load_new_files(
        store,
        build_feed_input(SALES, sales_path),
        build_feed_input(PARTIES, party_path),
        load_factory,
    )


def load_records(
    store: Store, sales: DataFrame, parties: DataFrame, load_factory: LoadFactory
) -> None:
    """Load feed records already read as strings. Files are fingerprinted by a content hash."""

    def build_feed_input(feed: Feed, records: DataFrame) -> _FeedInput:
        record_hash = xxhash64(
            "line_no", *(coalesce(name, lit("")) for name in feed.columns)
        )
        files = records.groupBy(lit(feed.name).alias("feed"), "file_name").agg(
            bit_xor(record_hash).alias("fingerprint")
        )

        def filter_records(selected_files: DataFrame) -> DataFrame:
            return (
                records
                if selected_files is files
                else lookup(records, selected_files, "file_name", "left_semi")
            )

        return _FeedInput(files, filter_records)

    _load_new_files(
        store,
        build_feed_input(SALES, sales),
        build_feed_input(PARTIES, parties),
        load_factory,
    )


def _load_new_files(
    store: Store, sales: _FeedInput, parties: _FeedInput, load_factory: LoadFactory
) -> None:
    spark = store.spark
    with checked_run(store, lengths=True) as run:
        sales_files, party_files = parallel_map(
            spark, partial(_find_new_files, run), [sales, parties]
        )
        if run.holds(LOADED_FILES) and sales_files.isEmpty() and party_files.isEmpty():
            return
        staged_sales, staged_parties = run_in_parallel(
            spark,
            lambda: stage_records(sales.records_of(sales_files), SALES),
            lambda: stage_records(parties.records_of(party_files), PARTIES),
        )
        load = load_factory(run, staged_sales.accepted, staged_parties.accepted)
        # Without a supplier and a customer, sales are only partially loaded and must be reprocessed.
        has_parties = not staged_parties.accepted.isEmpty() or load.has_stored_parties()
        completed_files = [sales_files, party_files] if has_parties else [party_files]
        run_in_parallel(
            spark,
            load.add_all,
            lambda: _append_rejects(run, staged_sales),
            lambda: _append_rejects(run, staged_parties),
            lambda: run.append(LOADED_FILES, union_all(completed_files)),
        )


def _find_new_files(run: Run, offer: _FeedInput) -> DataFrame:
    if not run.holds(LOADED_FILES):
        return offer.files
    return materialize(
        null_safe_anti_join(offer.files, run.read(LOADED_FILES), LOADED_FILES.columns)
    )


def _append_rejects(run: Run, staged: StagedFeed) -> None:
    feed = staged.feed
    new_rejects = null_safe_anti_join(
        staged.rejected, run.read(feed.rejects), feed.as_text.columns
    )
    run.append(feed.rejects, new_rejects)

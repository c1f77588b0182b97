"""Load each micro-batch of a stream with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.model.table import Table
from starloom.quality.gate import checked_run
from starloom.scratch import materialize
from starloom.sources.store import Run, Store

# Limits the micro-batch size when a stream catches up with a backlog.
BATCH_BYTES = 64 << 30

# Number of batches between small-file compactions.
COMPACT_EVERY = 50


def read_landing_stream(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Stream the Parquet files that land at ``path``, oldest first, using the table's schema."""
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    return reader.parquet(path)


def start_streaming_load(
    stream: DataFrame,
    store: Store,
    name: str,
    load_batch: Callable[[Run, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Load a batch every ``interval`` or, if none is given, load the available data and stop.

    The batch ID is published atomically with the batch's rows, after key and referential integrity
    checks. If Spark replays the batch after a restart, the stored ID prevents a duplicate load.
    The checkpoint is kept inside the store because neither is valid without the other.
    """

    def load_batch_once(batch: DataFrame, batch_id: int) -> None:
        with checked_run(store) as run:
            if batch_id <= run.marks.get(name, -1):
                return
            load_batch(run, batch)
            run.marks[name] = batch_id
            if (batch_id + 1) % COMPACT_EVERY == 0:
                for table in list(run.written):
                    run.compact(table)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(load_batch_once)
        .option("checkpointLocation", f"{store.location}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def merge_aggregates(
    run: Run, table: Table, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge ``rows`` into an aggregate table whose first column is its key or leading key column.

    ``aggregate`` reduces rows with the table's schema to one per key, and must be safe to apply to
    its own output. Only files containing a key from this batch are rewritten.
    """
    batch_aggregates = materialize(aggregate(rows), table.name)
    keys = batch_aggregates.select(table.columns[0])
    run.rewrite(
        table, keys, lambda existing: aggregate(existing.unionByName(batch_aggregates))
    )

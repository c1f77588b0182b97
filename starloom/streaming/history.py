"""Maintain an SCD Type 2 product table from the streaming change log.

The cost of a batch scales with the data it changes. In-order updates are merged against only the
product's current version. Only products with late-arriving updates are replayed from a stored log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from starloom.concurrency import run_in_parallel
from starloom.history.replay import replay_updates
from starloom.model.star import PRODUCT_UPDATES
from starloom.model.table import MONEY, Field, Table, text
from starloom.operators.frames import union_all
from starloom.operators.joins import prefilter_by_keys, lookup, anti_join_on_id
from starloom.operators.sizes import is_small
from starloom.scratch import materialize, materialize_if_large
from starloom.sources.store import Run, Store
from starloom.streaming.batches import start_streaming_load

# Each version is keyed by the update that opened it. last_update is the last update merged into it.
PRODUCT_HISTORY = Table(
    "product_history",
    (
        Field("update_id", "bigint", required=True),
        Field("product_id", "bigint", required=True),
        Field("category_id", "bigint", required=True),
        Field("supplier_id", "bigint", required=True),
        text("product_description"),
        Field("price", MONEY, required=True),
        Field("start_date", "timestamp", required=True),
        Field("end_date", "timestamp", required=True),
        Field("current_flag", "boolean", required=True),
        Field(
            "last_update", "struct<change_ts:timestamp,update_id:bigint>", required=True
        ),
    ),
    clustered_by=("current_flag",),
)

UPDATE_LOG = Table(
    PRODUCT_UPDATES.name, PRODUCT_UPDATES.fields, clustered_by=("product_id",)
)

_STATE_COLUMNS = [name for name in PRODUCT_UPDATES.columns if name != "logged_ts"]


def track_product_history(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Merge updates into the stored history, handling late arrivals and duplicates."""
    return start_streaming_load(
        updates, store, PRODUCT_HISTORY.name, _merge_history_batch, interval
    )


def _merge_history_batch(run: Run, batch: DataFrame) -> None:
    update_log = run.read(UPDATE_LOG)
    history = run.read(PRODUCT_HISTORY).withColumnRenamed("start_date", "change_ts")
    version_struct = struct(*_STATE_COLUMNS, "last_update").alias("open")
    current_versions = history.where("current_flag").select(
        "product_id", version_struct
    )
    incoming = materialize(
        lookup(
            batch.distinct(), current_versions, "product_id", "left", keys_from=batch
        )
    )

    # Only updates at or before the product's last update can be duplicates from earlier batches.
    is_late = (_update_sort_key() <= col("open.last_update")).eqNullSafe(True)
    in_order_updates, late_updates = incoming.where(~is_late), incoming.where(is_late)
    if has_late_updates := not late_updates.isEmpty():
        late_updates = materialize_if_large(
            anti_join_on_id(late_updates, update_log, "update_id"), "late"
        )
    new_updates = in_order_updates.unionByName(late_updates)

    def update_history() -> None:
        initial_states = (
            in_order_updates.where("open IS NOT NULL").select("open.*").distinct()
        )
        steps = _add_replay_flags(
            initial_states, stale=True, replayed=True
        ).unionByName(_to_replay_steps(in_order_updates))
        if has_late_updates:
            restart_points = materialize(
                _find_restart_points(late_updates, history), "restarts"
            )
            stale_steps = _add_replay_flags(
                _filter_from_restart(history, restart_points),
                stale=True,
                replayed=False,
            )
            log_steps = _filter_from_restart(
                _to_replay_steps(update_log).union(_to_replay_steps(new_updates)),
                restart_points,
            )
            in_order_steps = lookup(
                steps,
                restart_points,
                "product_id",
                "left_anti",
                keys_from=in_order_updates,
            )
            steps = union_all([in_order_steps, stale_steps, log_steps])
        _replace_stale_versions(run, materialize(steps, "steps"))

    updates_to_log = (
        new_updates
        if is_small(new_updates)
        else new_updates.orderBy("product_id", "update_id")
    )
    run_in_parallel(
        run.spark, update_history, lambda: run.append(UPDATE_LOG, updates_to_log)
    )


def _replace_stale_versions(run: Run, steps: DataFrame) -> None:
    """Replace the ``stale`` versions with versions rebuilt from the ``replayed`` steps."""
    stale_ids = steps.where("stale").select("update_id")
    versions = replay_updates(steps.where("replayed").drop("stale", "replayed"))

    def rewrite_history(new_versions: DataFrame, predicate: str = "true") -> None:
        def replace_versions(existing: DataFrame) -> DataFrame:
            return existing.join(stale_ids, "update_id", "left_anti").unionByName(
                new_versions
            )

        run.rewrite(PRODUCT_HISTORY, stale_ids, replace_versions, predicate)

    if is_small(steps) and is_small(run.read(PRODUCT_HISTORY)):
        rewrite_history(versions)
        return
    # Write closed versions to separate files so they are only reread for late-arriving updates.
    versions = materialize(versions, "replayed")
    only_current_affected = steps.where("NOT replayed").isEmpty()
    rewrite_history(
        versions.where("current_flag"),
        "current_flag" if only_current_affected else "true",
    )
    run.append(PRODUCT_HISTORY, versions.where("NOT current_flag"))


def _update_sort_key() -> Column:
    return struct("change_ts", "update_id")


def _to_replay_steps(updates: DataFrame) -> DataFrame:
    return _add_replay_flags(
        updates.withColumn("last_update", _update_sort_key()),
        stale=False,
        replayed=True,
    )


def _add_replay_flags(states: DataFrame, *, stale: bool, replayed: bool) -> DataFrame:
    flags = lit(stale).alias("stale"), lit(replayed).alias("replayed")
    return states.select(*_STATE_COLUMNS, "last_update", *flags)


def _find_restart_points(late_updates: DataFrame, history: DataFrame) -> DataFrame:
    """Find the point to replay from for each product with late-arriving updates.

    A late update can split, merge or reopen versions, starting with the version it falls within.
    """
    earliest_late_updates = late_updates.groupBy("product_id").agg(
        F.min(_update_sort_key()).alias("earliest")
    )
    candidate_versions = prefilter_by_keys(history, late_updates, "product_id")
    preceding_versions = (
        lookup(
            candidate_versions,
            earliest_late_updates,
            "product_id",
            where=_update_sort_key() < col("earliest"),
        )
        .groupBy("product_id")
        .agg(F.max(_update_sort_key()).alias("opener"))
    )
    return earliest_late_updates.join(preceding_versions, "product_id", "left").select(
        "product_id", coalesce("opener", "earliest").alias("restart")
    )


def _filter_from_restart(df: DataFrame, restart_points: DataFrame) -> DataFrame:
    candidates = prefilter_by_keys(df, restart_points, "product_id")
    return lookup(
        candidates,
        restart_points,
        "product_id",
        "left_semi",
        where=_update_sort_key() >= col("restart"),
    )

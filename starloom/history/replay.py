"""Build SCD Type 2 versions from a product change log using set-based operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from starloom.history.versions import period_end_columns, needs_new_version
from starloom.operators.picking import get_last_per_key
from starloom.operators.timeline import Timeline
from starloom.scratch import materialize_if_large

_TRACKED_COLUMNS = ("price", "product_description")


def replay_updates(updates: DataFrame, *, null_safe: bool = False) -> DataFrame:
    """Build versions from deduplicated updates, ordered by ``change_ts`` and ``update_id``.

    Each update is a full after-image, so whether it opens a version depends only on the previous
    update. A version is therefore a group of consecutive updates: ``update_id`` and ``start_date``
    come from the first update and all other columns from the last. Nulls sort first.
    """
    current_row = struct(*_TRACKED_COLUMNS)
    prev_row = col("previous")
    next_row = col("next")
    version_boundaries = (
        Timeline.of(updates, "product_id", ["change_ts", "update_id"])
        .with_neighbours(*_TRACKED_COLUMNS, "change_ts")
        .with_columns(
            is_first=prev_row.isNull()
            | needs_new_version(prev_row, current_row, null_safe=null_safe),
            is_last=next_row.isNull()
            | needs_new_version(current_row, next_row, null_safe=null_safe),
            **period_end_columns(next_row["change_ts"]),
        )
        .where(col("is_first") | col("is_last"))
        .with_neighbours("update_id", "change_ts")
    )
    first_update = when(col("is_first"), struct("update_id", "change_ts")).otherwise(
        prev_row
    )
    return version_boundaries.where(col("is_last")).select(
        first_update["update_id"].alias("update_id"),
        *[name for name in updates.columns if name not in ("update_id", "change_ts")],
        first_update["change_ts"].alias("start_date"),
        "end_date",
        "current_flag",
    )


def restate_history(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Rebuild the history with backdated updates, removing gaps, overlaps and redundant versions.

    Each dated version and each update is a state effective from its timestamp. On equal timestamps,
    updates take precedence over versions, and remaining ties go to the highest id.
    """
    state_columns = ("product_id", *_TRACKED_COLUMNS)
    states = versions.dropna(subset="start_date").selectExpr(
        *state_columns, "start_date", "false AS is_update", "product_scd_id AS id"
    )
    states = states.union(
        updates.select(*state_columns, "change_ts", lit(True), "update_id")
    )
    deduplicated = get_last_per_key(
        states, ["product_id", "start_date"], ["is_update", "id"]
    )
    prev_row = col("previous")
    return (
        Timeline.of(
            materialize_if_large(deduplicated, "states"), "product_id", ["start_date"]
        )
        .with_neighbours(*_TRACKED_COLUMNS)
        .where(
            prev_row.isNull()
            | needs_new_version(prev_row, struct(*_TRACKED_COLUMNS), null_safe=True)
        )
        .with_neighbours("start_date")
        .with_columns(**period_end_columns(col("next.start_date")))
        .with_position("version_no")
        .select(*state_columns, "version_no", "start_date", "end_date", "current_flag")
    )

"""SCD Type 1 dimensions: changed attributes are overwritten in place, with no history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from starloom.model import star
from starloom.model.table import Table
from starloom.operators.joins import lookup
from starloom.operators.picking import get_last_per_key
from starloom.plans.appending import append_keyed
from starloom.quality.gate import checked_run
from starloom.scratch import materialize
from starloom.sources.store import Release, Store


def upsert_members(warehouse: Store, dimension: Table, source_df: DataFrame) -> None:
    """Upsert the latest shop row for each natural key into the dimension.

    Existing members keep their ids, and members missing from the shop are not deleted. Only files
    that contain a changed member are rewritten.
    """
    natural_key = dimension.natural_key
    attributes = _updatable_columns(dimension)
    source_id = star.source_id_column(dimension)
    with checked_run(warehouse) as run:
        existing = run.read(dimension)
        incoming = source_df.dropna(subset=natural_key).withColumnRenamed(
            dimension.key, source_id
        )
        latest = materialize(
            get_last_per_key(incoming, [natural_key], [source_id]), "newest"
        )
        old_values = existing.select(
            dimension.key, natural_key, struct(attributes).alias("held")
        )
        updates = (
            lookup(old_values, latest, natural_key)
            .where(col("held") != struct(attributes))
            .drop("held")
        )
        run.upsert(dimension, materialize(updates, "changed"), dimension.key)
        inserts = latest.join(
            existing.select(natural_key).distinct(), natural_key, "left_anti"
        )
        append_keyed(run, dimension, inserts, [source_id])


def diff_members(before: Release, after: Release, dimension: Table) -> DataFrame:
    """Label each member in ``after`` as 'inserted', 'updated' or 'unchanged' since ``before``."""
    attributes = struct(_updatable_columns(dimension))
    old_values = before.read(dimension).select(dimension.key, attributes.alias("held"))
    action = (
        when(col("held").isNull(), "inserted")
        .when(col("held") != attributes, "updated")
        .otherwise("unchanged")
    )
    members = after.read(dimension).join(old_values, dimension.key, "left")
    return members.select(
        dimension.natural_key,
        dimension.key,
        *_updatable_columns(dimension),
        action.alias("action"),
    )


def _updatable_columns(dimension: Table) -> list[str]:
    key_columns = (dimension.natural_key, star.source_id_column(dimension))
    return [name for name in dimension.attributes if name not in key_columns]

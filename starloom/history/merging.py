"""Merge changes into the stored product dimension.

A price or description change closes the current version, preserving its values, and inserts a new
one (SCD2). Any other change overwrites the current version (SCD1). The closed version and its
successor are published atomically, and only files containing a changed version are rewritten.

All ids here are warehouse ids. For changes keyed by the shop's source ids, see ``shop_changes``.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from starloom.concurrency import run_in_parallel
from starloom.history.replay import replay_updates
from starloom.history.versions import (
    ATTRIBUTE_COLUMNS,
    needs_new_version,
    get_current_versions,
    open_period_columns,
)
from starloom.model.star import DIM_PRODUCT
from starloom.model.table import Field, Table
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup, anti_join_on_id
from starloom.operators.keys import with_dense_key
from starloom.operators.picking import get_last_per_key
from starloom.quality.gate import checked_run
from starloom.scratch import materialize
from starloom.sources.store import Release, Run, Store

# Tracks the updates already applied to the dimension, so that none is applied twice.
APPLIED_UPDATES = Table(
    "applied_updates",
    (
        Field("update_id", "bigint", required=True),
        Field("product_id", "bigint", required=True),
        Field("change_ts", "timestamp", required=True),
    ),
)

_UPDATE_COLUMNS = ("category_id", "supplier_id", "product_description", "price")
_INSERT_ONLY_COLUMNS = ("product_scd_id", "start_date", "origin", "origin_id")
_VERSION_COLUMNS = [
    name for name in DIM_PRODUCT.columns if name not in ("product_id", "product_scd_id")
]


def apply_updates(
    warehouse: Store, updates: DataFrame, *, null_safe: bool = False
) -> None:
    """Apply all updates in order, creating a version for each price or description change.

    An update is skipped if its product has no current version, or if it predates that version; use
    :func:`~starloom.history.replay.restate_history` to backfill those. A description changing to
    or from null counts as a change only with ``null_safe``.
    """
    with checked_run(warehouse) as run:
        apply_updates_in_run(run, updates, null_safe=null_safe)


def apply_updates_in_run(
    run: Run, updates: DataFrame, *, null_safe: bool = False
) -> None:
    """Perform :func:`apply_updates` within an existing run."""
    current = get_current_versions(run.read(DIM_PRODUCT), _VERSION_COLUMNS)
    deduplicated = updates.select(
        "update_id", "product_id", "change_ts", *_UPDATE_COLUMNS
    ).distinct()
    unapplied = anti_join_on_id(deduplicated, run.read(APPLIED_UPDATES), "update_id")
    product_lookup = current.select(
        "product_id", "product_name", "src_product_id", "start_date"
    )
    not_backdated = col("start_date").isNull() | (col("change_ts") >= col("start_date"))
    applicable = lookup(
        unapplied, product_lookup, "product_id", where=not_backdated, keys_from=updates
    )
    applicable = materialize(applicable.drop("start_date"), "due-updates")
    run_in_parallel(
        run.spark,
        lambda: _upsert_versions(
            run, _apply_updates_to_current(current, applicable, null_safe)
        ),
        lambda: run.append(APPLIED_UPDATES, applicable),
    )


def merge_latest(warehouse: Store, updates: DataFrame) -> None:
    """Merge only the latest update per product, using a null-safe comparison for descriptions."""
    with checked_run(warehouse) as run:
        latest = get_last_per_key(updates, ["product_id"], ["change_ts", "update_id"])
        start = col("stored.start_date")
        staged_updates = (
            latest.join(
                _pack_stored_versions(
                    get_current_versions(run.read(DIM_PRODUCT), _VERSION_COLUMNS)
                ),
                "product_id",
            )
            .where(start.isNull() | (col("change_ts") >= start))
            .selectExpr(
                "*",
                "stored.product_name",
                "'update' AS origin",
                "update_id AS origin_id",
            )
        )
        _upsert_versions(run, _build_version_changes(staged_updates, null_safe=True))


def merge_snapshot(warehouse: Store, products: DataFrame, load_time: datetime) -> None:
    """Merge a full product snapshot, for shops without a change log.

    Products without a current version get one; products missing from the snapshot are unchanged.
    """
    with checked_run(warehouse) as run:
        merge_snapshot_in_run(run, products, load_time)


def merge_snapshot_in_run(run: Run, products: DataFrame, load_time: datetime) -> None:
    """Perform :func:`merge_snapshot` within an existing run."""
    staged_updates = products.select(
        "product_id",
        *ATTRIBUTE_COLUMNS,
        lit(load_time).alias("change_ts"),
        lit("shop").alias("origin"),
        col("product_id").alias("origin_id"),
    ).join(
        _pack_stored_versions(
            get_current_versions(run.read(DIM_PRODUCT), _VERSION_COLUMNS)
        ),
        "product_id",
        "left",
    )
    _upsert_versions(run, _build_version_changes(staged_updates, null_safe=False))


def update_products(
    warehouse: Store,
    condition: Column,
    values: Mapping[str, Column],
    change_ts: datetime,
) -> None:
    """Update current versions like SQL's ``UPDATE ... SET ... WHERE ...``, preserving history.

    The expressions in ``values`` may reference the existing column values.
    """
    if unknown_columns := sorted(set(values).difference(ATTRIBUTE_COLUMNS)):
        raise ValueError(
            f"Only {ATTRIBUTE_COLUMNS} can be updated, not {unknown_columns}"
        )
    typed_values = {
        name: value.cast(DIM_PRODUCT.type_of(name)) for name, value in values.items()
    }
    lineage = {"origin": lit("successor"), "origin_id": col("product_scd_id")}
    with checked_run(warehouse) as run:
        staged_updates = (
            run.read(DIM_PRODUCT)
            .where(condition & col("current_flag"))
            .withColumn("stored", struct(DIM_PRODUCT.columns))
            .withColumns({**typed_values, **lineage, "change_ts": lit(change_ts)})
        )
        _upsert_versions(run, _build_version_changes(staged_updates, null_safe=False))


def update_price_by_name(
    warehouse: Store, product_name: str, price: Decimal, change_ts: datetime
) -> None:
    """Update the price of every current version with the given name, preserving history."""
    update_products(
        warehouse, col("product_name") == product_name, {"price": lit(price)}, change_ts
    )


def build_merge_report(before: Release, after: Release) -> DataFrame:
    """Return the current version and merge action for each product current in both releases."""
    scd1_attributes = struct("category_id", "supplier_id")
    previous = get_current_versions(before.read(DIM_PRODUCT)).select(
        "product_id",
        col("product_scd_id").alias("earlier_id"),
        scd1_attributes.alias("earlier_filing"),
    )
    has_new_version = col("product_scd_id") != col("earlier_id")
    action = (
        when(has_new_version, "versioned")
        .when(scd1_attributes != col("earlier_filing"), "overwritten")
        .otherwise("untouched")
    )
    current = get_current_versions(
        after.read(DIM_PRODUCT), [*ATTRIBUTE_COLUMNS, "start_date"]
    )
    return current.join(previous, "product_id").select(
        "product_id",
        action.alias("action"),
        when(has_new_version, col("earlier_id")).alias("closed_scd_id"),
        "product_scd_id",
        *ATTRIBUTE_COLUMNS,
        "start_date",
    )


def _apply_updates_to_current(
    current: DataFrame, updates: DataFrame, null_safe: bool
) -> DataFrame:
    """Return the affected current versions with ``updates`` applied, plus any new versions."""
    affected = current.join(
        updates.select("product_id").distinct(), "product_id", "left_semi"
    )
    affected = materialize(affected, "touched-versions")
    # With a null timestamp and update id, the current version sorts before its product's updates.
    initial_states = affected.select("product_id", "src_product_id", *ATTRIBUTE_COLUMNS)
    replayed = replay_updates(union_all([initial_states, updates]), null_safe=null_safe)
    versions = materialize(replayed, "replayed")
    new_versions = versions.dropna(subset="update_id").selectExpr(
        "*", "'update' AS origin", "update_id AS origin_id"
    )
    existing_versions = (
        versions.where(col("update_id").isNull())
        .drop("start_date")
        .join(_pack_stored_versions(affected), "product_id")
        .withColumn("end_date", expr("IF(current_flag, stored.end_date, end_date)"))
        .select("*", *[f"stored.{name}" for name in _INSERT_ONLY_COLUMNS])
    )
    return union_all([new_versions, existing_versions]).select(DIM_PRODUCT.columns)


def _pack_stored_versions(versions: DataFrame) -> DataFrame:
    return versions.select("product_id", struct(DIM_PRODUCT.columns).alias("stored"))


def _build_version_changes(staged_updates: DataFrame, *, null_safe: bool) -> DataFrame:
    """Compare staged updates with their ``stored`` versions and return the versions to upsert.

    Each input row contains ``stored`` (null for a new product), ``product_id``, all attributes,
    ``change_ts``, and the ``origin`` and ``origin_id`` to use for a new version.
    """
    stored = col("stored")
    incoming = struct(*ATTRIBUTE_COLUMNS)
    creates_version = stored.isNull() | needs_new_version(
        stored, incoming, null_safe=null_safe
    )
    closed = stored.withField("end_date", col("change_ts"))
    closed = closed.withField("current_flag", lit(False))
    overwritten = stored
    for name in ATTRIBUTE_COLUMNS:
        overwritten = overwritten.withField(name, col(name))
    overrides = {
        "product_scd_id": lit(None).cast("bigint"),
        "src_product_id": stored["src_product_id"],
        **open_period_columns(col("change_ts")),
    }
    new_version = struct(
        [overrides.get(name, col(name)).alias(name) for name in DIM_PRODUCT.columns]
    )
    changes = (
        when(stored.isNull(), array(new_version))
        .when(creates_version, array(closed, new_version))
        .when(overwritten != stored, array(overwritten))
    )
    return staged_updates.select(inline(changes))


def _upsert_versions(run: Run, versions: DataFrame) -> None:
    """Upsert versions by surrogate key, generating keys for new versions.

    New keys increase chronologically within each product, so the highest key is the latest version.
    """
    order_by = [
        asc_nulls_first("product_scd_id"),
        "product_id",
        "start_date",
        "origin_id",
    ]
    last_key = run.last_keys(DIM_PRODUCT)["product_scd_id"]
    numbered = with_dense_key(versions, "_key", order_by, after=last_key)
    keyed_versions = numbered.withColumn(
        "product_scd_id", coalesce("product_scd_id", "_key")
    )
    run.upsert(DIM_PRODUCT, keyed_versions, "product_scd_id")

"""Incrementally load the warehouse from the shop: append new rows, leaving existing ones unchanged.

A dimension row is new if no stored row has its natural key; a fact is new if no stored row has its
shop id. A fact with an unresolved parent is deferred: a later run loads it once the parent has
arrived.

Each shop table is compared with its target table once. The new rows are materialized, and all
later steps, including building key maps, process only those rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from starloom.concurrency import parallel_map, run_in_parallel
from starloom.history.shop_changes import sync_shop_products
from starloom.history.versions import open_period_columns
from starloom.model import shop, star
from starloom.model.table import Table
from starloom.operators.bitmaps import bitmap_anti_join
from starloom.operators.joins import lookup
from starloom.operators.picking import build_unique_lookup
from starloom.plans.appending import append_keyed
from starloom.plans.calendar import add_dates, with_date_id
from starloom.plans.held_rows import record_held_rows, filter_valid_lengths
from starloom.plans.key_maps import (
    build_fact_key_map,
    build_key_map,
    with_warehouse_keys,
)
from starloom.quality.gate import checked_run
from starloom.scratch import materialize, materialize_if_large
from starloom.sources.database import Database
from starloom.sources.extracts import Source
from starloom.sources.store import Release, Run, Store

_ROOT_TABLES = (shop.CATEGORIES, shop.SUPPLIERS, shop.CUSTOMERS, shop.EMPLOYEES)


def top_up_warehouse(
    source: Source,
    warehouse: Store,
    load_time: datetime,
    *,
    track_changes: bool = False,
    check_lengths: bool = False,
) -> None:
    """Append all shop rows missing from the warehouse and publish the result atomically.

    With ``track_changes``, existing products whose price or description changed get a new version.
    With ``check_lengths``, rows that exceed a declared string length are quarantined, never
    truncated, and the ``held_rows`` table records every shop row left unloaded for any reason.
    """
    with checked_run(warehouse, lengths=check_lengths) as run:
        tables = incoming = _read_shop(source)
        if check_lengths:
            incoming = {
                table: filter_valid_lengths(table, rows)
                for table, rows in tables.items()
            }
        if track_changes:
            sync_shop_products(run, tables, load_time)
        _add_missing_rows(run, incoming, tables, load_time)
        if check_lengths:
            record_held_rows(run, tables)


def add_members(
    run: Run, dimension: Table, source_df: DataFrame, *, one_per_key: bool = False
) -> DataFrame:
    """Append the rows from :func:`find_new_members` and return them as stored.

    New rows that share a natural key are all appended; ``one_per_key`` keeps only the first.
    """
    natural_key = dimension.natural_key
    source_id = star.source_id_column(dimension)
    if one_per_key:
        shop_id = star.shop_id_column(source_id)
        first_ids = build_unique_lookup(
            source_df.dropna(subset=natural_key), natural_key, shop_id
        ).select(shop_id)
        source_df = source_df.join(first_ids, shop_id).unionByName(
            source_df.where(isnull(natural_key))
        )
    return append_keyed(
        run, dimension, find_new_members(run, dimension, source_df), [source_id]
    )


def find_new_members(
    release: Release, dimension: Table, source_df: DataFrame
) -> DataFrame:
    """Return shop rows whose natural key is not in the dimension, with the id as a ``src_`` column.

    Keys are compared exactly. A null key never matches, so the shop id prevents such a row from
    being inserted twice.
    """
    natural_key = dimension.natural_key
    source_id = star.source_id_column(dimension)
    existing = release.read(dimension)
    incoming = source_df.withColumnRenamed(star.shop_id_column(source_id), source_id)
    unmatched = lookup(
        incoming, existing.select(natural_key).distinct(), natural_key, "left_anti"
    )
    return unmatched.join(
        existing.select(source_id).dropna().distinct(), source_id, "left_anti"
    )


def new_facts(release: Release, fact: Table, source_df: DataFrame) -> DataFrame:
    """Return shop rows that map to no stored fact, with the id as a ``src_`` column.

    Shipments are excluded until they have a date.
    """
    source_id = star.source_id_column(fact)
    incoming = source_df.withColumnRenamed(fact.key, source_id)
    if fact.date_column:
        incoming = incoming.where(isnotnull(fact.date_column))
    if not release.holds(fact):
        return incoming
    new = bitmap_anti_join(incoming, build_fact_key_map(release, fact), source_id)
    return incoming if new is incoming else materialize(new, "new-facts")


def append_products(
    run: Run, new: DataFrame, load_time: datetime, *key_maps: DataFrame
) -> DataFrame:
    """Append the ``new`` products whose category and supplier resolve, as current versions."""
    lineage_columns = {"origin": lit("shop"), "origin_id": col("src_product_id")}
    versions = with_warehouse_keys(new, key_maps, "inner")
    versions = versions.withColumns(
        {**open_period_columns(lit(load_time)), **lineage_columns}
    )
    return append_keyed(run, star.DIM_PRODUCT, versions, ["src_product_id"])


def add_facts(
    run: Run, fact: Table, source_df: DataFrame, *key_maps: DataFrame
) -> DataFrame:
    """Append the :func:`new_facts` whose parents are in ``key_maps`` and return them as stored."""
    return _append_resolved_facts(run, fact, new_facts(run, fact, source_df), *key_maps)


def append_facts(run: Run, fact: Table, rows: DataFrame) -> DataFrame:
    """Append rows with resolved foreign keys, after adding their dates to the date dimension."""
    if fact.date_column:
        if run.holds(fact) and rows.isEmpty():
            return fact.empty(run.spark)
        add_dates(run, rows, fact.date_column)
        rows = with_date_id(run, rows, fact.date_column)
    return append_keyed(run, fact, rows, [star.source_id_column(fact)])


def _append_resolved_facts(
    run: Run, fact: Table, new: DataFrame, *key_maps: DataFrame
) -> DataFrame:
    resolved = with_warehouse_keys(new, key_maps, "inner")
    return append_facts(
        run, fact, materialize_if_large(resolved) if fact.date_column else resolved
    )


def _add_missing_rows(
    run: Run,
    incoming: Mapping[Table, DataFrame],
    tables: Mapping[Table, DataFrame],
    load_time: datetime,
) -> None:
    """Append new ``incoming`` rows, resolving parents against the unfiltered shop ``tables``."""

    def load_root_or_find_new(table: Table) -> DataFrame | None:
        """Load a root table immediately. For other tables, return new rows or None to skip."""
        target = star.SOURCE_TO_TARGET[table]
        if table in _ROOT_TABLES:
            add_members(run, target, incoming[table])
            return None
        if target is star.DIM_PRODUCT:
            new = materialize(
                find_new_members(run, target, incoming[table]), "new-products"
            )
        else:
            new = new_facts(run, target, incoming[table])
        return None if run.holds(target) and new.isEmpty() else new

    def build_parent_key_map(parent: Table, used_by: DataFrame) -> DataFrame:
        if parent is shop.ORDERS:
            return build_fact_key_map(run, star.FACT_ORDERS)
        return build_key_map(
            run, star.SOURCE_TO_TARGET[parent], tables[parent], used_by=used_by
        )

    def load_tables(*ordered_tables: Table) -> None:
        for table in ordered_tables:
            if (new := new_rows_by_table[table]) is None:
                continue
            key_maps = parallel_map(
                run.spark,
                partial(build_parent_key_map, used_by=new),
                shop.get_parent_tables(table),
            )
            if table is shop.PRODUCTS:
                append_products(run, new, load_time, *key_maps)
            else:
                _append_resolved_facts(
                    run, star.SOURCE_TO_TARGET[table], new, *key_maps
                )

    new_rows_by_table = dict(
        zip(shop.TABLES, parallel_map(run.spark, load_root_or_find_new, shop.TABLES))
    )
    load_tables(shop.PRODUCTS)
    run_in_parallel(
        run.spark,
        lambda: load_tables(shop.ORDERS, shop.SHIPMENTS),
        lambda: load_tables(shop.INVENTORY),
    )


def _read_shop(source: Source) -> dict[Table, DataFrame]:
    """Read all shop tables. A live database is read once, for consistency and to limit its load."""
    if isinstance(source, Database):
        dfs = parallel_map(
            source.spark, lambda table: materialize(source.read(table)), shop.TABLES
        )
        return dict(zip(shop.TABLES, dfs))
    return {table: source.read(table) for table in shop.TABLES}

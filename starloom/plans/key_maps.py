"""Map shop ids, which are not valid warehouse keys, to warehouse surrogate keys.

A *key map* is a DataFrame with a ``src_`` column of shop ids and the matching warehouse keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct

from starloom.history.versions import get_current_versions, build_product_key_lookup
from starloom.model import shop, star
from starloom.model.table import Table
from starloom.operators.joins import lookup
from starloom.operators.picking import build_unique_lookup
from starloom.scratch import materialize
from starloom.sources.extracts import Source
from starloom.sources.store import Release


def build_key_map(
    release: Release,
    dimension: Table,
    source_df: DataFrame,
    *,
    used_by: DataFrame | None = None,
    feed_names_only: bool = False,
) -> DataFrame:
    """Map shop rows to dimension members by source id, falling back to the first natural key match.

    With ``used_by``, only the shop rows it references are mapped. With ``feed_names_only``, the
    natural key fallback excludes members that were loaded from another shop row.
    """
    natural_key = dimension.natural_key
    source_id = star.source_id_column(dimension)
    existing = release.read(dimension)
    shop_id = star.shop_id_column(source_id)
    referenced = source_df
    if used_by is not None:
        referenced = source_df.join(
            used_by.select(shop_id).distinct(), shop_id, "left_semi"
        )

    def build_lookup(df: DataFrame, join_key: str, alias: str) -> DataFrame:
        df = df.dropna(subset=join_key)
        if dimension is star.DIM_PRODUCT:
            members = build_product_key_lookup(df, join_key)
        else:
            members = build_unique_lookup(df, join_key, dimension.key)
        return members.select(join_key, struct(dimension.serials).alias(alias))

    candidates = existing.where(isnull(source_id)) if feed_names_only else existing
    ids = referenced.select(col(shop_id).alias(source_id), natural_key)
    resolved = (
        lookup(
            ids,
            build_lookup(candidates, natural_key, "namesake"),
            natural_key,
            "left",
            keys_from=source_df,
        )
        .join(build_lookup(existing, source_id, "own"), source_id, "left")
        .select(source_id, coalesce("own", "namesake").alias("member"))
    )
    return materialize(
        resolved.where("member IS NOT NULL").select(source_id, "member.*"), "key-map"
    )


def build_fact_key_map(release: Release, fact: Table) -> DataFrame:
    """Build the key map of a fact table. Removed duplicates map to the surviving fact."""
    key_map = release.read(fact).select(star.source_id_column(fact), fact.key)
    if not release.holds(star.MERGED_FACTS):
        return key_map
    merged = release.read(star.MERGED_FACTS).where(col("table_name") == fact.name)
    return key_map.union(merged.select("src_id", "kept_id"))


def build_shared_id_key_map(
    members: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Build the key map of a dimension that reuses the shop's ids. Expects one row per member."""
    return members.select(
        col(key).alias(f"{star.SOURCE_PREFIX}{key}"), key, *extra_columns
    )


def build_shared_id_order_key_maps(source: Source) -> tuple[DataFrame, DataFrame]:
    """Build shared-id customer and product key maps. Orders map to current product versions only."""
    current_versions = get_current_versions(source.read(star.PRODUCT_VERSIONS), [])
    return (
        build_shared_id_key_map(source.read(shop.CUSTOMERS), "customer_id"),
        build_shared_id_key_map(current_versions, "product_id", "product_scd_id"),
    )


def with_warehouse_keys(
    df: DataFrame, key_maps: Sequence[DataFrame], how: str
) -> DataFrame:
    """Rename the shop id columns to ``src_`` columns and join the matching warehouse keys."""
    source_ids = [key_map.columns[0] for key_map in key_maps]
    joined = renamed = df.withColumnsRenamed(
        {star.shop_id_column(name): name for name in source_ids}
    )
    for source_id, key_map in zip(source_ids, key_maps):
        joined = lookup(joined, key_map, source_id, how, keys_from=renamed)
    return joined

"""Group rows into connected components, regardless of path length.

The graph is contracted level by level. Each task runs union-find on its local edges and assigns a
root to every node; nodes are replaced by their roots; and the edges that still connect different
roots form the next, smaller graph. Roots are chosen by a hash that changes with each level, so
paths shrink by a constant factor regardless of id order, and the number of levels is logarithmic
(Boegeholz, Brand and Todor, "In-database connected component analysis").
No task needs all edges of a node or of a component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from starloom.operators.joins import lookup
from starloom.scratch import materialize

# A task processes this many edges at a time, which bounds its memory usage.
MAX_EDGES_PER_BATCH = 1_000_000


def build_edges_by_value(df: DataFrame, key: str) -> DataFrame:
    """Build edges ``a``-``b`` between the keys of rows whose other columns are equal and non-null.

    Each row is linked to the lowest key with the same values: n - 1 edges rather than all pairs.
    """
    value_columns = [name for name in df.columns if name != key]
    non_null = df.dropna().withColumnRenamed(key, "a")
    key_bounds = non_null.groupBy(value_columns).agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    return (
        lookup(non_null, key_bounds.where("b < last"), value_columns)
        .where("a <> b")
        .select("a", "b")
    )


def with_group_id(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``group_id``: the lowest ``key`` in the row's component, or its own key if isolated."""
    groups = connected_components(edges).withColumnRenamed("node", key)
    return df.join(groups, key, "left").withColumn(
        "group_id", coalesce("group_id", key)
    )


def connected_components(
    edges: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` of bigint edges ``a``-``b`` to its component's lowest id, ``group_id``."""
    roots_by_level = []
    edges = materialize(edges.select("a", "b").hint("rebalance"), "links")
    while not roots_by_level or not edges.isEmpty():
        roots_by_level.append(_compute_roots(edges, len(roots_by_level), links_at_once))
        edges = _contract_edges(edges, roots_by_level[-1])
    members = roots_by_level.pop()
    for roots in reversed(roots_by_level):
        joined = lookup(roots, members.toDF("leader", "above"), "leader", "left")
        members = materialize(
            joined.selectExpr("node", "coalesce(above, leader) AS leader")
        )
    group_ids = members.groupBy("leader").agg(F.min("node").alias("group_id"))
    return lookup(members, group_ids, "leader").select("node", "group_id")


def _compute_roots(edges: DataFrame, level: int, links_at_once: int) -> DataFrame:
    def priority(node: str) -> Column:
        return xxhash64(lit(level), node)

    local_roots = edges.select("a", "b", priority("a"), priority("b")).mapInArrow(
        _make_root_finder(links_at_once), "node bigint, leader bigint"
    )
    roots = local_roots.groupBy("node").agg(
        min_by("leader", priority("leader")).alias("leader")
    )
    return materialize(roots, "leaders")


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = edges
    for endpoint in "ab":
        with_roots = lookup(
            with_roots,
            roots.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            keys_from=edges,
        )
    contracted = with_roots.where("leader_a <> leader_b").selectExpr(
        "greatest(leader_a, leader_b) AS a", "least(leader_a, leader_b) AS b"
    )
    return materialize(contracted.distinct().hint("rebalance"), "links")


def _make_root_finder(links_at_once: int) -> Callable[[Iterator], Iterator]:
    """Build the ``mapInArrow`` function as a closure, so workers do not need this package."""

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, priority_a, priority_b = map(
            np.asarray, pa.Table.from_batches(batches).columns
        )
        # The hash of a single bigint has no collisions, so this indexes the nodes by priority.
        _, first_idx, endpoints = np.unique(
            np.concatenate([priority_a, priority_b]),
            return_index=True,
            return_inverse=True,
        )
        nodes = np.concatenate([a, b])[first_idx]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "leader": nodes[parent]})

    def find_roots_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            chunk, size = [*chunk, batch], size + len(batch)
            if size >= links_at_once:
                yield find_roots(chunk)
                chunk, size = [], 0
        if chunk:
            yield find_roots(chunk)

    return find_roots_in_chunks

"""Verify candidate pairs in tiles, each comparing a left block of sets with a right block.

A tile's overlaps are computed as a product of binary matrices, so near-duplicates are shuffled once
per tile rather than once per pair. A tile without a right side compares its left side with itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, concat, posexplode, size, struct

from starloom.llm.arrays import lengths_to_segment_ids, run_start_mask
from starloom.llm.documents import repartition_by_keys
from starloom.operators.joins import lookup

EDGE_SCHEMA = "a bigint, b bigint, overlap bigint, union bigint"

_TOKEN_BATCH_SIZE = 2048


def verified_links(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction, *, spanning: bool
) -> DataFrame:
    """Return the similar pairs ``a`` < ``b`` from each ``tile`` of ``left`` and ``right`` ids.

    With ``spanning``, each tile returns only a spanning forest of its similar pairs.
    """
    exploded = tiles.select(
        "tile",
        size("left").alias("on_left"),
        posexplode(concat("left", "right")).alias("place", "doc_id"),
    )
    members = exploded.select(
        "tile", "doc_id", (col("place") >= col("on_left")).alias("right")
    )
    with_sets = lookup(members, sets.select("doc_id", "n_shingles", "shared"), "doc_id")
    member = struct("right", "doc_id", "n_shingles", "shared")
    grouped = (
        repartition_by_keys(with_sets, "tile")
        .groupBy("tile")
        .agg(collect_list(member).alias("members"))
    )
    verify = partial(_verify_candidates, threshold=threshold, spanning=spanning)
    return grouped.select("members").mapInArrow(verify, EDGE_SCHEMA)


def count_token_overlaps(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``left`` and ``right``."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    is_run_start = run_start_mask(tokens[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = lengths_to_segment_ids([len(token_set) for token_set in sets])[order][
        is_shared
    ]
    column_ids = np.cumsum(is_run_start[is_shared]) - 1
    num_columns = int(column_ids[-1]) + 1 if len(column_ids) else 0
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_columns, _TOKEN_BATCH_SIZE):
        chunk = slice(*np.searchsorted(column_ids, [start, start + _TOKEN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_TOKEN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[set_ids[chunk], column_ids[chunk] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def find_spanning_edges(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the indices of edges ``a``-``b`` that form a spanning forest of the graph."""
    root = np.arange(num_nodes)
    selected = [np.zeros(0, np.int64)]
    pending_edges = np.arange(len(a))
    while len(
        pending_edges := pending_edges[root[a[pending_edges]] != root[b[pending_edges]]]
    ):
        endpoint_roots = np.sort(
            [root[a[pending_edges]], root[b[pending_edges]]], axis=0
        )
        higher_roots, first_indices = np.unique(endpoint_roots[1], return_index=True)
        selected.append(pending_edges[first_indices])
        root[higher_roots] = endpoint_roots[0, first_indices]
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return np.concatenate(selected)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    edges = []
    for batch in batches:
        tiles = batch["members"]
        *scalar_columns, shared_tokens = tiles.values.flatten()
        is_right, ids, sizes = (
            column.to_numpy(zero_copy_only=False) for column in scalar_columns
        )
        offsets = tiles.offsets.to_pylist()
        for tile in map(slice, offsets, offsets[1:]):
            sets = [
                np.frombuffer(tokens, np.uint64)
                for tokens in shared_tokens[tile].to_pylist()
            ]
            edges.append(
                _find_similarity_edges(
                    sets, is_right[tile], ids[tile], sizes[tile], threshold, spanning
                )
            )
            if len(edges) >= 1000 or edges[-1].shape[1] >= 1000:
                yield _edges_to_batch(edges)
                edges = []
    if edges:
        yield _edges_to_batch(edges)


def _find_similarity_edges(
    sets: list[np.ndarray],
    is_right: np.ndarray,
    ids: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
    spanning: bool,
) -> np.ndarray:
    left = np.flatnonzero(~is_right)
    right = np.flatnonzero(is_right) if is_right.any() else left
    overlap = count_token_overlaps(sets, left, right)
    union = sizes[left, None] + sizes[right] - overlap
    is_similar = overlap * threshold.denominator >= union * threshold.numerator
    row, column = np.nonzero(np.triu(is_similar, 1) if right is left else is_similar)
    if spanning and len(row) > 1:
        selected = find_spanning_edges(left[row], right[column], len(sets))
        row, column = row[selected], column[selected]
    endpoints = np.sort([ids[left[row]], ids[right[column]]], axis=0)
    return np.vstack([endpoints, overlap[row, column], union[row, column]])


def _edges_to_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(list(np.hstack(edges)), names=["a", "b", "overlap", "union"])

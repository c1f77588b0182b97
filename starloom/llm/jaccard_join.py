"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Group identical texts into equivalence classes, each represented by its lowest id.
2. Count shingles across all classes (``shingles``), and index each set by the rare tokens in its
   prefix and by combinations of the frequent ones (``signatures``). A text whose prefix contains
   only shingles unique to it has no signature, which filters out most texts.
3. Partition the remaining sets into blocks of bounded size, co-locating likely matches. Two blocks
   that share a signature form a tile, which ``tiles`` verifies. Only verified pairs become rows.
4. When grouping, first prune hot signatures with thousands of sets: compare their sets with a pivot
   set, and skip comparisons between those that end up in the same connected component.

Null text is treated as empty, and a text without words matches nothing, not even its duplicates.
Rows with a null id are excluded. Rows that share an id are deduplicated to one text, chosen by
hash. Other columns are ignored, and empty input produces empty results.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm.documents import null_to_empty, estimate_row_bytes, exclude_ids
from starloom.llm.shingles import GROUP_BYTES, frequency_level, summarize_sets, text_key
from starloom.llm.signatures import compute_signatures
from starloom.llm.tiles import verified_links
from starloom.operators.components import connected_components
from starloom.operators.joins import blocked_join, lookup
from starloom.scratch import materialize

_SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, shared binary, "
    "signatures array<struct<signature: bigint, as_smaller: boolean>>"
)
_SIGNATURES_ARROW_TYPE = pa.list_(
    pa.struct([("signature", pa.int64()), ("as_smaller", pa.bool_())])
)

# Token budget per set in a block. Larger sets count as multiple sets toward the block size.
_TOKENS_PER_SET = 500


class JoinTuning(NamedTuple):
    """Performance settings that control how work is partitioned. They do not affect results."""

    # Shingles with a document frequency above the first bound are indexed in pairs, then triples.
    class_bounds: tuple[int, ...] = (16, 1024)
    # Sets per block, which limits a tile to about a million pairs.
    block_sets: int = 1_000
    # A signature is pruned while it has more sets than this outside its largest component.
    crowd_sets: int = 5_000
    group_bytes: int = GROUP_BYTES


class SimilarityResult(NamedTuple):
    # ``doc_id``, ``n_shingles`` and ``class_id``, the lowest id with identical text.
    members: DataFrame
    # Every similar pair of classes ``a`` < ``b``, with the ``overlap`` and ``union`` of their sets.
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    tuning: JoinTuning = JoinTuning(),
) -> SimilarityResult:
    """Find all pairs with Jaccard similarity >= ``threshold`` on shingles of length ``words``."""
    min_similarity = _threshold_to_fraction(threshold)
    members, sets = _build_signature_index(docs, words, min_similarity, tuning)
    tiles = _build_tiles(_build_postings(sets), tuning, min_similarity)
    return SimilarityResult(
        members, verified_links(tiles, sets, min_similarity, spanning=False)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    tuning: JoinTuning = JoinTuning(),
) -> DataFrame:
    """Return the members of :func:`find_similar_pairs`, labeled by connected component.

    ``component_id`` is the lowest id among transitively linked documents. The cost of a
    near-duplicate group scales with its size rather than its number of pairs.
    """
    min_similarity = _threshold_to_fraction(threshold)
    members, sets = _build_signature_index(docs, words, min_similarity, tuning)
    postings, pivot_links = _prune_postings(
        _build_postings(sets), sets, min_similarity, tuning
    )
    links = verified_links(
        _build_tiles(postings, tuning, min_similarity),
        sets,
        min_similarity,
        spanning=True,
    )
    components = connected_components(links.select("a", "b").union(pivot_links))
    labeled = lookup(
        members, components.toDF("class_id", "component_id"), "class_id", "left"
    )
    component_id = coalesce("component_id", "class_id").alias("component_id")
    return labeled.select("doc_id", "n_shingles", component_id, "class_id")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows with the lowest id in their group or a null id, preserving all columns."""
    groups = find_near_duplicate_groups(docs, words, threshold)
    duplicate_ids = groups.where("doc_id <> component_id").select("doc_id")
    return exclude_ids(docs, col("doc_id"), duplicate_ids)


def _threshold_to_fraction(threshold: float) -> Fraction:
    fraction = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return fraction


def _build_signature_index(
    docs: DataFrame, words: int, threshold: Fraction, tuning: JoinTuning
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all classes, and one shingle set with its signatures per class."""
    rows = docs.select(col("doc_id").cast("bigint"), null_to_empty("text")).where(
        "doc_id IS NOT NULL"
    )
    text_metadata = struct(text_key(), estimate_row_bytes().alias("bytes")).alias(
        "text"
    )
    doc_keys = rows.select("doc_id", text_metadata).groupBy("doc_id")
    doc_keys = doc_keys.agg(F.max("text").alias("text"), F.count("*").alias("repeats"))
    doc_keys = materialize(doc_keys.select("doc_id", "text.*", "repeats"), "text-keys")
    rows = _deduplicate_ids(
        rows, doc_keys.where("repeats > 1").select("doc_id", "text_key")
    )
    canonical = doc_keys.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.sum("bytes")
    )
    canonical = materialize(canonical.toDF("text_key", "doc_id", "bytes"), "classes")
    summarize = partial(
        _build_signature_sets, threshold=threshold, class_bounds=tuning.class_bounds
    )
    sets = summarize_sets(
        rows, canonical, words, summarize, _SET_SCHEMA, tuning.group_bytes
    )
    sets = materialize(sets, "sets")

    classes = canonical.join(sets, "doc_id").selectExpr(
        "text_key", "doc_id AS class_id", "n_shingles"
    )
    class_id = when(col("n_shingles") > 0, col("class_id")).otherwise(col("doc_id"))
    members = lookup(doc_keys, classes, "text_key")
    members = members.select("doc_id", "n_shingles", class_id.alias("class_id"))
    return materialize(members, "members"), sets


def _deduplicate_ids(rows: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Keep one row per id in ``duplicate_ids``, matching its ``text_key``, to avoid group skew."""
    if duplicate_ids.isEmpty():
        return rows
    selected_rows = lookup(
        rows.select("*", text_key()), duplicate_ids, duplicate_ids.columns, "left_semi"
    )
    unique_rows = lookup(rows, duplicate_ids.select("doc_id"), "doc_id", "left_anti")
    return unique_rows.unionByName(selected_rows.drop("text_key").distinct())


def _build_signature_sets(
    ids: np.ndarray,
    shingles: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
    class_bounds: tuple[int, ...],
) -> pa.Table:
    """Compute the size, shared shingles and signatures of each set.

    Shingles unique to one text cannot contribute to an overlap, so they are counted but not stored.
    """
    sizes = np.diff(offsets)
    shared_counts = np.diff(np.searchsorted(np.flatnonzero(levels), offsets))
    is_candidate = (sizes > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    bounds = frequency_level(np.array(class_bounds))
    shared_bytes = [None] * len(ids)
    signature_lists = [None] * len(ids)
    for row in np.flatnonzero(is_candidate):
        span = slice(offsets[row], offsets[row + 1])
        order = np.argsort(levels[span], kind="stable")[-shared_counts[row] :]
        shared = shingles[span][order]
        classes = 1 + np.searchsorted(bounds, levels[span][order])
        signatures = compute_signatures(
            shared.tolist(),
            classes.tolist(),
            int(sizes[row]),
            threshold,
            len(bounds) + 1,
        )
        shared_bytes[row], signature_lists[row] = shared.tobytes(), list(
            signatures.items()
        )
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "n_shingles": sizes,
            "shared": pa.array(shared_bytes, pa.binary()),
            "signatures": pa.array(signature_lists, _SIGNATURES_ARROW_TYPE),
        }
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index of the signatures that can produce a candidate pair.

    Each posting includes its signature's lowest id (``first``) and set count (``crowd``).
    """
    entries = sets.select("doc_id", "n_shingles", inline("signatures"))
    candidate_signatures = (
        entries.groupBy("signature")
        .agg(F.min("doc_id"), F.count("*"), F.max("as_smaller"))
        .toDF("signature", "first", "crowd", "needed")
        .where("crowd > 1 AND needed")
        .drop("needed")
    )
    postings = lookup(entries, candidate_signatures, "signature").withColumn(
        "settled", lit(False)
    )
    return materialize(postings, "postings")


def _prune_postings(
    postings: DataFrame, sets: DataFrame, threshold: Fraction, tuning: JoinTuning
) -> tuple[DataFrame, DataFrame]:
    """Mark the connected sets of hot signatures as ``settled``, and return the postings and links.

    Each iteration compares the unsettled sets of every hot signature with a pivot chosen from them.
    Iteration stops when no hot signatures remain, or when two consecutive iterations together
    reduce their unsettled postings by less than 10%. The rest are handled by tile verification.
    """
    links = postings.selectExpr("doc_id AS a", "doc_id AS b").limit(0)
    is_hot = col("crowd") > tuning.crowd_sets
    unsettled_counts = []
    for iteration in count():
        unsettled = postings.where(is_hot & ~col("settled"))
        unsettled_counts.append(unsettled.count())
        if (
            not unsettled_counts[-1]
            or iteration >= 2
            and unsettled_counts[-1] > 0.9 * unsettled_counts[-3]
        ):
            break
        new_links = verified_links(
            _build_pivot_tiles(unsettled, iteration), sets, threshold, spanning=True
        )
        components = materialize(
            connected_components(new_links.select("a", "b").union(links)), "groups"
        )
        links = components.toDF("a", "b")
        marked = _mark_largest_components(
            postings.where(is_hot), components.toDF("doc_id", "group")
        )
        postings = materialize(marked, "postings").unionByName(postings.where(~is_hot))
    return postings, links


def _build_pivot_tiles(postings: DataFrame, seed: int) -> DataFrame:
    """Build single-pair tiles between a random pivot set of each signature and its other sets."""
    sort_key = xxhash64(lit(seed), "doc_id")
    pivots = postings.groupBy("signature").agg(
        min_by("doc_id", sort_key).alias("centre")
    )
    pairs = lookup(postings, pivots, "signature").where("doc_id <> centre")
    tiles = pairs.select(struct("centre", "doc_id").alias("tile")).distinct()
    tiles = tiles.selectExpr(
        "tile", "array(tile.centre) AS left", "array(tile.doc_id) AS right"
    )
    return materialize(tiles, "stars")


def _mark_largest_components(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Mark each signature's largest component ``settled``; ``crowd`` counts the sets outside it."""
    labeled = lookup(postings.drop("crowd", "settled"), components, "doc_id", "left")
    labeled = labeled.withColumn("group", coalesce("group", "doc_id"))
    largest_components = (
        labeled.groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg(F.max(struct("count", "group"))["group"], F.sum("count") - F.max("count"))
        .toDF("signature", "largest", "crowd")
    )
    unresolved_signatures = materialize(largest_components.where("crowd > 0"), "crowds")
    marked = lookup(labeled, unresolved_signatures, "signature", keys_from=postings)
    return marked.withColumn("settled", expr("group = largest")).drop(
        "group", "largest"
    )


def _assign_blocks(postings: DataFrame, block_sets: int) -> DataFrame:
    """Assign each set a ``block``, co-locating sets by the lowest id across their signatures."""
    block_keys = postings.groupBy("doc_id").agg(
        F.min("first").alias("home"),
        ceil(F.max("n_shingles") / _TOKENS_PER_SET).alias("weight"),
    )
    block_keys = materialize(block_keys, "homes")
    salt_counts = block_keys.groupBy("home").agg(
        ceil(F.sum("weight") / block_sets).alias("pieces")
    )
    salt = pmod(xxhash64("doc_id"), coalesce("pieces", lit(1)))
    joined = lookup(block_keys, salt_counts.where("pieces > 1"), "home", "left")
    return joined.select("doc_id", xxhash64("home", salt).alias("block"))


def _build_tiles(
    postings: DataFrame, tuning: JoinTuning, threshold: Fraction
) -> DataFrame:
    """Build a tile per block pair, with the sets of each that share a signature with the other."""
    cells = (
        lookup(postings, _assign_blocks(postings, tuning.block_sets), "doc_id")
        .groupBy("signature", "block", "settled")
        .agg(
            sort_array(collect_list("doc_id")).alias("ids"),
            F.min(when(col("as_smaller"), col("n_shingles"))).alias("least_smaller"),
            F.min("n_shingles").alias("least"),
            F.max("n_shingles").alias("most"),
        )
    )
    cells = materialize(cells, "cells")
    left, right = (
        cells.select("signature", struct(*cells.columns[1:]).alias(side))
        for side in ("one", "other")
    )

    def size_filter_sql(a: str, b: str) -> str:
        ratio_check = (
            f"{a}.most * {threshold.denominator} >= {b}.least * {threshold.numerator}"
        )
        return f"{a}.least_smaller <= {b}.most AND {ratio_check}"

    join_condition = expr(
        "(one.settled OR one.block < other.block OR one.block = other.block AND size(one.ids) > 1) "
        f"AND ({size_filter_sql('one', 'other')} OR {size_filter_sql('other', 'one')})"
    )
    cell_pairs = blocked_join(
        left, right.where("NOT other.settled"), "signature", join_condition
    )
    block_pairs = cell_pairs.groupBy(
        array("one.block", "other.block").alias("tile")
    ).agg(
        array_distinct(flatten(collect_set("one.ids"))).alias("left"),
        array_distinct(flatten(collect_set("other.ids"))).alias("right"),
    )
    tiles = block_pairs.selectExpr(
        "tile",
        "if(tile[0] = tile[1], array_union(left, right), left) AS left",
        "if(tile[0] = tile[1], array(), right) AS right",
    )
    return materialize(tiles, "tiles")

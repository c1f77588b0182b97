"""Build word shingle sets, ordered by each shingle's document frequency in the corpus.

Frequencies are computed over the whole corpus without shuffling one row per shingle. Texts are
partitioned into groups of a few megabytes. Each group pre-aggregates its shingle counts and sends
them to the counting buckets as packed arrays of four-byte values, so a bucket receives a shingle
once per group regardless of its frequency. Buckets respond with one byte per shingle, in request
order. Each group then recomputes its shingles and aligns the responses with them.

Shingles are 64-bit hashes. Buckets see only part of each hash, so collisions can inflate a
frequency. This affects the order equally for all texts, so it never changes the result of a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    isnull,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from starloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_string_array,
    slice_texts,
)
from starloom.llm.documents import (
    repartition_by_keys,
    compute_group_count,
    null_to_empty,
)
from starloom.llm.words import GOLDEN_GAMMA, NOT_SPACE, find_words, mix64

# Bytes of text per group, which yields up to a million shingles.
GROUP_BYTES = 6 << 20

_GROUPS_PER_BUCKET = 2
_KEYS_AT_ONCE = 3 << 20

# Takes a group's document ids, their concatenated shingles, the per-document offsets,
# and the frequency level of each shingle.
SummaryFn = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def frequency_level(doc_frequency: np.ndarray | int) -> np.ndarray:
    """Quantize a document frequency to a log-scale byte. Only a frequency of 1 maps to 0."""
    return np.ceil(4 * np.log2(doc_frequency)).astype(np.uint8)


def text_key() -> Column:
    return unhex(sha2(null_to_empty("text"), 256)).alias("text_key")


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with per-text offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with at least one word but
    fewer than ``width`` produces a single shingle of all its words.
    """
    results = [_shingle_batch(texts[rows], width) for rows in slice_texts(texts)]
    shingles = np.concatenate(
        [np.zeros(0, np.uint64), *(chunk for chunk, _ in results)]
    )
    return shingles, lengths_to_offsets(
        [size for _, sizes in results for size in sizes.tolist()]
    )


def summarize_sets(
    docs: DataFrame,
    chosen: DataFrame,
    width: int,
    summary: SummaryFn,
    schema: str,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Apply ``summary`` to the ``chosen`` texts' shingle sets, with frequencies across those texts.

    ``docs`` has one row per id. ``chosen`` has one row per distinct text: its ``text_key``, a
    representative ``doc_id``, and the total ``bytes`` of all its copies.
    """
    num_groups = compute_group_count(chosen, "bytes", group_bytes)
    num_buckets = -(-num_groups // _GROUPS_PER_BUCKET)
    group = pmod(xxhash64("doc_id"), lit(num_groups)).alias("group")
    # Partitioning by id spreads duplicate texts across groups. Each selects its representatives.
    texts = docs.select(group, text_key(), "text")
    representatives = chosen.select(group, "doc_id", "text_key")

    def cogroup_with_texts(
        df: DataFrame, func: Callable, output_schema: str
    ) -> DataFrame:
        left, right = (
            repartition_by_keys(side, "group").groupBy("group") for side in (texts, df)
        )
        return left.cogroup(right).applyInArrow(func, output_schema)

    def shingle_group(
        group_texts: pa.Table, selected: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = pc.index_in(selected["text_key"], group_texts["text_key"])
        return build_shingle_sets(
            group_texts["text"].take(indices).combine_chunks(), width
        )

    def build_requests(
        key: tuple, group_texts: pa.Table, selected: pa.Table
    ) -> pa.Table:
        return _build_frequency_requests(
            key[0].as_py(), shingle_group(group_texts, selected)[0], num_buckets
        )

    def summarize(group_texts: pa.Table, combined: pa.Table) -> pa.Table:
        selected = combined.filter(pc.is_valid(combined["doc_id"]))
        group_responses = combined.filter(pc.is_null(combined["doc_id"])).sort_by(
            "bucket"
        )
        shingles, offsets = shingle_group(group_texts, selected)
        _, inverse = np.unique(shingles, return_inverse=True)
        levels = _from_binary_array(group_responses["levels"], np.uint8)[inverse]
        return summary(selected["doc_id"].to_numpy(), shingles, offsets, levels)

    requests = cogroup_with_texts(
        representatives,
        build_requests,
        "asker bigint, bucket bigint, keys binary, counts binary",
    )
    responses = (
        repartition_by_keys(requests, "bucket")
        .withColumn("counts", explode(array("counts", lit(None))))
        .sortWithinPartitions("bucket", isnull("counts"))
        .mapInArrow(
            _serve_frequency_requests, "group bigint, bucket bigint, levels binary"
        )
    )
    return cogroup_with_texts(
        representatives.unionByName(responses, allowMissingColumns=True),
        summarize,
        schema,
    )


def _shingle_batch(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts, NOT_SPACE)
    counts = np.diff(words.firsts)
    # Zero-pad each text so that a short text still produces one full-width shingle.
    starts = words.firsts[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(counts.sum() + (width - 1) * len(texts), np.uint64)
    padded[concat_ranges(starts, counts)] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(counts - width + 1, counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], np.diff(lengths_to_offsets(distinct_mask)[offsets])


def _build_frequency_requests(
    group_id: int, shingles: np.ndarray, num_buckets: int
) -> pa.Table:
    """Pack a group's counts. A hash's high 32 bits select the bucket; the low 32 are the key."""
    distinct, counts = np.unique(shingles, return_counts=True)
    bucket_ids = ((distinct >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(starts, len(distinct))
    return pa.table(
        {
            "asker": np.full(len(starts), group_id),
            "bucket": bucket_ids[starts],
            "keys": _to_binary_array(distinct.astype(np.uint32), offsets),
            "counts": _to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _serve_frequency_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream each bucket's requests in two passes: sum the counts, then emit the responses.

    A task keeps only the bucket's distinct keys in memory, even if every group requests a hot key.
    """
    for _, chunks in groupby(
        _split_at_bucket_boundaries(batches), lambda chunk: chunk["bucket"][0].as_py()
    ):
        for is_second_pass, pass_chunks in groupby(
            chunks, lambda chunk: chunk["counts"].null_count > 0
        ):
            if not is_second_pass:
                keys, totals = _sum_counts_by_key(pass_chunks)
                levels = frequency_level(totals)
                continue
            for chunk in pass_chunks:
                # Searching in sorted order is several times faster.
                requested_keys, inverse = np.unique(
                    _from_binary_array(chunk["keys"], np.uint32), return_inverse=True
                )
                response_levels = levels[np.searchsorted(keys, requested_keys)][inverse]
                offsets = lengths_to_offsets(
                    pc.binary_length(chunk["keys"]).to_numpy() // keys.itemsize
                )
                columns = [
                    chunk["asker"],
                    chunk["bucket"],
                    _to_binary_array(response_levels, offsets),
                ]
                yield pa.record_batch(columns, names=["group", "bucket", "levels"])


def _split_at_bucket_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the bucket changes or its second pass begins."""
    for batch in batches:
        is_second_pass = batch["counts"].is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            run_start_mask(batch["bucket"].to_numpy(), is_second_pass)
        )
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _sum_counts_by_key(
    chunks: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and their totals, deferring merges until the buffer doubles."""

    def merge_counts(
        parts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*parts))
        distinct, inverse = np.unique(keys, return_inverse=True)
        return distinct, np.bincount(inverse, counts)

    buffer, remaining_capacity = [], _KEYS_AT_ONCE
    for chunk in chunks:
        buffer.append(
            (
                _from_binary_array(chunk["keys"], np.uint32),
                _from_binary_array(chunk["counts"], np.uint32),
            )
        )
        remaining_capacity -= len(buffer[-1][0])
        if remaining_capacity < 0:
            buffer = [merge_counts(buffer)]
            remaining_capacity = len(buffer[0][0])
    return merge_counts(buffer)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_string_array(values, offsets * values.itemsize).view(pa.binary())


def _from_binary_array(pieces: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(pieces.to_pylist()), kind)

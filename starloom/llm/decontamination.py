"""Detect benchmark contamination in a training corpus using a positional index.

Each item is split into n-grams of ``window`` words. A shorter item yields a single n-gram, and an
item with no words yields none. Items are searched in size-bounded blocks, each against all index
shards, so the full benchmark never has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from starloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    slice_by_size,
)
from starloom.llm.documents import (
    compute_group_count,
    estimate_row_bytes,
    row_hash,
    exclude_ids,
)
from starloom.llm.positional_index import (
    Matches,
    Phrases,
    IndexShard,
    build_index,
    list_indexed_documents,
    write_index,
)
from starloom.llm.words import ALPHANUMERIC, find_words
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.scratch import materialize, scratch_folder

WINDOW_WORDS = 10

# Target size of each block of benchmark items that is broadcast and searched.
BLOCK_BYTES = 2 << 20

_PASSAGE_SCHEMA = (
    "doc_id bigint, item_id string, start bigint, end bigint, row_hash bigint"
)
_MATCH_BATCH_SIZE = 1 << 20


class _BenchmarkNgrams(NamedTuple):
    """The distinct n-grams in a block of items, each mapped to the items that contain it."""

    phrases: Phrases
    items: np.ndarray
    item_offsets: np.ndarray


def find_contaminated_passages(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the word spans ``[start, end)`` in each ``doc_id`` that match an ``item_id``.

    ``slop`` is the number of extra words allowed between the words of an n-gram. Overlapping matches
    of the same item are merged. ``item_id`` is returned as a string, and ``row_hash`` distinguishes
    documents that share an id.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    items = materialize(items, "items")
    num_blocks = compute_group_count(items, estimate_row_bytes(), block_bytes)
    item_block = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return union_all(
        _search_index(
            index, items.where(item_block == block_id).toArrow(), window, slop
        )
        for block_id in range(num_blocks)
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matched ``spans``, ``n_hit`` and ``item_ids`` for each row.

    Spans use word offsets and do not overlap; ``item_ids`` is sorted lexicographically. A null text
    has no words. Items with a null id still match but are not listed. Each row is evaluated on its
    own text, even if its id is null or duplicated. Other columns are ignored, and an empty benchmark
    matches nothing.
    """
    index = _materialize_index(docs)
    join_key = struct("doc_id", "row_hash").alias("key")
    hits = (
        find_contaminated_passages(index, benchmark, window, slop)
        .groupBy(join_key)
        .agg(
            sort_array(collect_set(struct("start", "end"))["start"]).alias("starts"),
            sort_array(collect_set(struct("start", "end"))["end"]).alias("ends"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    hits = materialize(hits, "hits").withColumn(
        "spans", _union_spans(col("starts"), col("ends"))
    )
    indexed_docs = list_indexed_documents(index).select("doc_id", "n_words", join_key)
    spans, item_ids = (
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    )
    n_hit = aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    joined = lookup(indexed_docs, hits, "key", "left")
    return joined.select("doc_id", "n_words", spans, n_hit.alias("n_hit"), item_ids)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows whose text has a benchmark match, keeping all columns. Ids may be null or repeat."""
    passages = find_contaminated_passages(
        _materialize_index(docs), benchmark, window, slop
    )
    return exclude_ids(docs, row_hash(), passages.select("row_hash"))


def _materialize_index(docs: DataFrame) -> DataFrame:
    return write_index(build_index(docs), scratch_folder(docs.sparkSession, "index"))


def _union_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted starts and ends.

    A gap occurs wherever the n-th end is less than the next start.
    """
    merged_starts = F.filter(
        starts, lambda start, i: ~(start <= get(ends, i - 1)).eqNullSafe(True)
    )
    merged_ends = F.filter(
        ends, lambda end, i: ~(get(starts, i + 1) <= end).eqNullSafe(True)
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )


def _search_index(
    index: DataFrame, items: pa.Table, window: int, slop: int
) -> DataFrame:
    broadcast_items = index.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast_items.value["item_id"].combine_chunks()
        ngrams = _build_benchmark_ngrams(
            broadcast_items.value["text"].combine_chunks(), window
        )
        for shard in (
            IndexShard(batch, row) for batch in batches for row in range(len(batch))
        ):
            merged = np.zeros((4, 0), np.int64)
            for matches in shard.find(ngrams.phrases, slop):
                for new_passages in _expand_matches_by_item(matches, ngrams):
                    merged = _merge_overlapping_passages(
                        np.hstack([merged, new_passages])
                    )
            doc, item, start, end = merged
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids.take(doc),
                    "item_id": item_ids.take(item),
                    "start": start,
                    "end": end,
                    "row_hash": shard.row_hashes.take(doc),
                }
            )

    passages = materialize(
        index.mapInArrow(search_partition, _PASSAGE_SCHEMA), "passages"
    )
    broadcast_items.destroy()
    return passages


def _build_benchmark_ngrams(texts: pa.Array, window: int) -> _BenchmarkNgrams:
    words = find_words(texts, ALPHANUMERIC)
    encoded = words.as_strings().dictionary_encode()
    word_counts = np.diff(words.firsts)
    ngram_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    item = lengths_to_segment_ids(ngram_counts)
    positions = concat_ranges(words.firsts[:-1], ngram_counts)[:, None] + np.arange(
        window
    )
    term_ids = encoded.indices.to_numpy().take(positions, mode="clip")
    term_ids[positions >= words.firsts[item + 1, None]] = -1
    ngrams, ngram_ids = np.unique(term_ids, axis=0, return_inverse=True)
    ngram_ids, item = np.unique([ngram_ids.ravel(), item], axis=1)
    return _BenchmarkNgrams(
        Phrases(encoded.dictionary, ngrams),
        item,
        lengths_to_offsets(np.bincount(ngram_ids)),
    )


def _expand_matches_by_item(
    matches: Matches, ngrams: _BenchmarkNgrams
) -> Iterator[np.ndarray]:
    """Expand each match to one (doc, item, start, end) entry per item containing its n-gram."""
    item_starts = ngrams.item_offsets[matches.phrase]
    item_counts = ngrams.item_offsets[matches.phrase + 1] - item_starts
    for batch in slice_by_size(item_counts, _MATCH_BATCH_SIZE):
        doc, start, end = (
            np.repeat(column[batch], item_counts[batch]) for column in matches[1:]
        )
        yield np.stack(
            [
                doc,
                ngrams.items[concat_ranges(item_starts[batch], item_counts[batch])],
                start,
                end,
            ]
        )


def _merge_overlapping_passages(passages: np.ndarray) -> np.ndarray:
    doc, item, start, end = passages[:, np.lexsort(passages[::-1])]
    is_first = run_start_mask(doc, item)
    # Add an increasing offset per (doc, item) group so the running maximum resets for each group.
    group_offset = np.cumsum(is_first) << 32
    max_end = np.maximum.accumulate(end + group_offset) - group_offset
    is_first[1:] |= start[1:] >= max_end[:-1]
    return np.stack(
        [doc[is_first], item[is_first], start[is_first], max_end[np.roll(is_first, -1)]]
    )

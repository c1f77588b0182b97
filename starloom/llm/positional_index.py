"""Positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document. Each row is a shard covering a few megabytes of text, with its
terms and a sorted posting list of positions for each. Building it needs no shuffle, and even the
most frequent term is spread across all shards. The index is an ordinary table that can be written
once and reused for any number of query sets.

Phrase search takes the positions of the rarest term as candidates, then intersects them with each
remaining term's posting list at the expected offset, from least to most frequent.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Terms are
compared as strings, so matches are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from starloom.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    slice_by_size,
    split_batches,
)
from starloom.llm.documents import row_hash
from starloom.llm.words import ALPHANUMERIC, find_words

# ``terms`` is space-delimited. ``term_counts`` and ``positions`` are packed 32-bit integers, and
# positions are word offsets from the start of the shard.
INDEX_SCHEMA = (
    "doc_ids array<bigint>, row_hashes array<bigint>, doc_words array<bigint>, "
    "terms string, term_counts binary, positions binary"
)

# Each shard row is 1-2 MB, so the Parquet writer must check its buffer sizes after every row.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_CANDIDATE_BATCH_SIZE = 1 << 20
_POSITION_STRIDE = 1 << 40


class Phrases(NamedTuple):
    terms: pa.Array
    # One row per phrase: its words as indices into ``terms``, padded with -1.
    words: np.ndarray


class Matches(NamedTuple):
    phrase: np.ndarray
    doc: np.ndarray  # document index within the shard
    start: np.ndarray  # start word offset within the document (inclusive)
    end: np.ndarray  # end word offset (exclusive)


def build_index(docs: DataFrame, shard_bytes: int = SLICE_BYTES) -> DataFrame:
    """Index the full ``text`` of every row. Null text has no words; ids may be null or duplicated."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_shard_row, split_batches(batches, "text", shard_bytes))

    return docs.select(col("doc_id").cast("bigint"), row_hash(), "text").mapInArrow(
        build_shards, INDEX_SCHEMA
    )


def write_index(index_df: DataFrame, path: str) -> DataFrame:
    """Write the index to a new directory and return the stored table."""
    index_df.write.options(**_WIDE_ROW_WRITE_OPTIONS).parquet(path)
    return read_index(index_df.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def list_indexed_documents(index_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_hash`` and ``n_words`` per indexed row without reading postings."""
    docs = index_df.select(inline(arrays_zip("doc_ids", "row_hashes", "doc_words")))
    return docs.toDF("doc_id", "row_hash", "n_words")


class IndexShard:
    """A single index row, deserialized for searching."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        self.doc_ids = batch["doc_ids"][row].values
        self.row_hashes = batch["row_hashes"][row].values
        self._doc_offsets = lengths_to_offsets(
            batch["doc_words"][row].values.to_numpy()
        )
        self._terms = pc.split_pattern(batch["terms"][row], " ").values
        self._counts = np.frombuffer(batch["term_counts"][row].as_py(), "<u4").astype(
            np.int64
        )
        self._offsets = lengths_to_offsets(self._counts)
        self._positions = np.frombuffer(batch["positions"][row].as_py(), "<u4").astype(
            np.int64
        )
        # Pack the term id into the high bits so one binary search covers many posting lists.
        self._keys = lengths_to_segment_ids(self._counts) << 32 | self._positions

    def find(self, phrases: Phrases, slop: int = 0) -> Iterator[Matches]:
        """Yield spans containing a phrase's words in order, with at most ``slop`` intervening words.

        Spans that contain a shorter match of the same phrase are excluded.
        """
        if not len(self._positions):
            return
        query_term_ids = (
            pc.index_in(self._terms, phrases.terms).fill_null(-1).to_numpy()
        )
        shard_term_ids = np.full(len(phrases.terms), -1)
        shard_term_ids[query_term_ids[query_term_ids >= 0]] = np.flatnonzero(
            query_term_ids >= 0
        )
        word_mask = phrases.words >= 0
        candidate_phrases = np.flatnonzero(
            ((shard_term_ids[phrases.words] >= 0) | ~word_mask).all(axis=1)
        )
        terms = shard_term_ids[phrases.words[candidate_phrases]]
        word_mask = word_mask[candidate_phrases]
        frequency = np.where(word_mask, self._counts[terms], _POSITION_STRIDE)
        for batch_slice in slice_by_size(frequency.min(axis=1), _CANDIDATE_BATCH_SIZE):
            frequency_order = np.argsort(frequency[batch_slice], axis=1)
            lengths = word_mask[batch_slice].sum(axis=1)
            phrase, anchor = self._intersect(
                terms[batch_slice], frequency_order, lengths, slop
            )
            anchor_offset = frequency_order[phrase, 0]
            length = lengths[phrase]
            start = anchor - anchor_offset
            end = anchor - anchor_offset + length
            if slop:
                start, end = self._tightest(
                    terms[batch_slice], phrase, anchor, anchor_offset, length
                )
            doc_index = np.searchsorted(self._doc_offsets, anchor, "right") - 1
            doc_start = self._doc_offsets[doc_index]
            doc_end = self._doc_offsets[doc_index + 1]
            is_within_slop = end - start <= length + slop
            match_indices = np.flatnonzero(
                is_within_slop & (doc_start <= start) & (end <= doc_end)
            )
            match_indices = match_indices[
                _find_minimal_spans(
                    phrase[match_indices], start[match_indices], end[match_indices]
                )
            ]
            columns = (
                candidate_phrases[batch_slice][phrase],
                doc_index,
                start - doc_start,
                end - doc_start,
            )
            yield Matches(*(column[match_indices] for column in columns))

    def _intersect(
        self,
        terms: np.ndarray,
        frequency_order: np.ndarray,
        lengths: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the positions of each phrase's rarest term that have all other terms within range."""
        rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
        phrase = lengths_to_segment_ids(self._counts[rarest_terms])
        anchor = self._positions[
            concat_ranges(self._offsets[rarest_terms], self._counts[rarest_terms])
        ]
        for rank in range(1, terms.shape[1]):
            word_index = frequency_order[phrase, rank]
            offset = word_index - frequency_order[phrase, 0]
            min_position = anchor + offset - slop * (offset < 0)
            is_in_range = (
                self._next(terms[phrase, word_index], min_position)
                <= min_position + slop
            )
            keep_mask = is_in_range | (rank >= lengths[phrase])
            phrase = phrase[keep_mask]
            anchor = anchor[keep_mask]
        return phrase, anchor

    def _tightest(
        self,
        terms: np.ndarray,
        phrase: np.ndarray,
        anchor: np.ndarray,
        anchor_offset: np.ndarray,
        length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest span around each anchor that contains the phrase's words in order."""
        first, last = anchor.copy(), anchor.copy()
        for step in range(1, terms.shape[1]):
            active = np.flatnonzero(
                (anchor_offset + step < length) & (last < _POSITION_STRIDE)
            )
            last[active] = self._next(
                terms[phrase[active], anchor_offset[active] + step], last[active] + 1
            )
            active = np.flatnonzero(
                (anchor_offset >= step) & (first > -_POSITION_STRIDE)
            )
            first[active] = self._previous(
                terms[phrase[active], anchor_offset[active] - step], first[active]
            )
        return first, last + 1

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or ``_POSITION_STRIDE``."""
        indices = np.searchsorted(self._keys, terms << 32 | np.maximum(positions, 0))
        next_positions = self._positions.take(indices, mode="clip")
        return np.where(
            indices < self._offsets[terms + 1], next_positions, _POSITION_STRIDE
        )

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before a position, or ``-_POSITION_STRIDE``."""
        indices = np.searchsorted(self._keys, terms << 32 | positions) - 1
        previous_positions = self._positions.take(indices, mode="clip")
        return np.where(
            indices >= self._offsets[terms], previous_positions, -_POSITION_STRIDE
        )


def _find_minimal_spans(
    phrase: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return indices of spans that contain no other. Starts and ends must be sorted per phrase."""
    distinct = np.flatnonzero(run_start_mask(phrase, start, end))
    phrase = phrase[distinct]
    start = start[distinct]
    end = end[distinct]
    return distinct[
        run_start_mask(phrase, start) & run_start_mask(phrase[::-1], end[::-1])[::-1]
    ]


def _build_shard_row(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = find_words(docs["text"], ALPHANUMERIC)
    encoded = words.as_strings().dictionary_encode()
    terms = encoded.dictionary
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
    return pa.record_batch(
        {
            "doc_ids": to_list_array(docs["doc_id"], [0, len(docs)]),
            "row_hashes": to_list_array(docs["row_hash"], [0, len(docs)]),
            "doc_words": to_list_array(np.diff(words.firsts), [0, len(docs)]),
            "terms": pc.binary_join(to_list_array(terms, [0, len(terms)]), " "),
            "term_counts": [np.bincount(term_ids).astype("<u4").tobytes()],
            "positions": [postings.astype("<u4").tobytes()],
        }
    )

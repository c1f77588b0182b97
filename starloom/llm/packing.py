"""Pack tokenized documents into fixed-length sequences using first-fit decreasing bin packing.

Documents are assigned to random groups of a few thousand, and each group is tokenized and packed
independently. Only text is shuffled, never token ids. A document is split only if it exceeds the
sequence length, yielding full sequences plus a remainder. A tournament tree over the remaining
capacity of each sequence finds the first one that fits a chunk in logarithmic time.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from starloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_string_array,
    to_struct_array,
    slice_texts,
)
from starloom.llm.documents import (
    repartition_by_keys,
    compute_group_count,
    null_to_empty,
    estimate_row_bytes,
)
from starloom.llm.tokenizing import CachingEncoder
from starloom.operators.joins import lookup
from starloom.scratch import materialize

# Target bytes of text per group. Only the last few sequences of each group are underfilled.
GROUP_BYTES = 6 << 20

ID_BYTES = 4

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class TournamentTree:
    """Tree over equal-capacity bins. Each node stores the maximum free capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Place an item in the first bin with enough free capacity and return the bin index."""
        free_capacity, node = self._room, 1
        if size > free_capacity[node]:
            raise ValueError(f"No bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (free_capacity[2 * node] < size)
        bin_index = node - self._leaves
        free_capacity[node] -= size
        while node := node // 2:
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
        return bin_index


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin index of each item. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    bins = np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    bins[order] = [tree.place(size) for size in sizes[order].tolist()]
    return bins


def default_tokenizer_path() -> str:
    """Return the byte-level BPE tokenizer path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    length: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    ``token_ids`` holds ``length`` little-endian 32-bit ids: ``n_tokens`` tokens, then padding.
    ``pieces`` lists the chunks in order, each with its source document. ``start`` is the chunk's
    position among the document's ``doc_tokens`` ids, and ``offset`` its position in the sequence.
    If ``pad_powers_of_two`` is false, sequences whose ``n_tokens`` is a power of two are not padded,
    for trainers that batch sequences by those lengths.

    ``end_id`` is appended to every document, so null or empty text yields one token. Rows with null
    or duplicate ids are packed too. Other columns are ignored, and empty input gives empty output.
    The partitioning of ``docs`` matters only when a row's duplicates would overflow a group.
    """
    grouped_df = assign_random_groups(docs, seed, group_bytes)
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def pack_group(table: pa.Table) -> pa.Table:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = CachingEncoder(
                tokenizer_broadcast.value["definition"]
            )
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc_ids = table["doc_id"].combine_chunks()
        texts = table["text"].combine_chunks()
        token_ids, doc_lengths = _tokenize_texts(
            texts, tokenizer_broadcast.value["encoder"], end_id
        )
        first_sequence_id = table["group"][0].as_py() << 32
        return _pack_sequences(
            doc_ids,
            token_ids,
            doc_lengths,
            first_sequence_id,
            length,
            pad_id,
            pad_powers_of_two,
        )

    return (
        repartition_by_keys(grouped_df, "group")
        .groupBy("group")
        .applyInArrow(pack_group, SEQUENCE_SCHEMA)
    )


def assign_random_groups(docs: DataFrame, seed: int, group_bytes: int) -> DataFrame:
    """Assign each ``doc_id`` and ``text`` to a ``group`` with about ``group_bytes`` of text.

    Groups are assigned by row hash. Duplicate rows that would overflow one group are salted with
    their source partition id and their row number within it, which spreads them across groups.
    """
    df = docs.select(col("doc_id").cast("bigint"), null_to_empty("text"))
    df = df.withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
    sizes_df = (
        df.groupBy("draw")
        .agg(F.sum(estimate_row_bytes()).alias("bytes"), F.count("*").alias("repeats"))
        .groupBy(expr(f"if(repeats > 1 AND bytes > {group_bytes}, draw, NULL) AS draw"))
        .agg(F.sum("bytes").alias("bytes"))
    )
    sizes_df = materialize(sizes_df, "loads")
    skewed_keys_df = sizes_df.select("draw").dropna()
    if not skewed_keys_df.isEmpty():
        salt = row_number().over(Window.partitionBy("draw", "origin").orderBy("draw"))
        salted_df = (
            lookup(
                df.withColumn("origin", spark_partition_id()),
                skewed_keys_df,
                "draw",
                "left_semi",
            )
            .withColumn("draw", xxhash64("draw", "origin", salt))
            .drop("origin")
        )
        df = lookup(df, skewed_keys_df, "draw", "left_anti").unionByName(salted_df)
    group_id = pmod("draw", lit(compute_group_count(sizes_df, "bytes", group_bytes)))
    return df.select(group_id.alias("group"), "doc_id", "text")


def _tokenize_texts(
    texts: pa.Array, encoder: CachingEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    token_ids, doc_lengths = [], []
    for batch_slice in slice_texts(texts):
        batch_token_ids, offsets = encoder.encode(texts[batch_slice])
        token_ids.append(np.insert(batch_token_ids, offsets[1:], end_id))
        doc_lengths.append(np.diff(offsets) + 1)
    return np.concatenate(token_ids), np.concatenate(doc_lengths)


def _pack_sequences(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    first_sequence_id: int,
    length: int,
    pad_id: int,
    pad_powers_of_two: bool,
) -> pa.Table:
    chunks_per_doc = -(-doc_lengths // length)
    doc_index = lengths_to_segment_ids(chunks_per_doc)
    start = length * concat_ranges(0, chunks_per_doc)
    size = np.minimum(doc_lengths[doc_index] - start, length)

    sequence_index = first_fit_decreasing(size, length)
    order = np.lexsort((-size, sequence_index))
    doc_index = doc_index[order]
    start = start[order]
    size = size[order]
    sequence_index = sequence_index[order]
    first_chunk = lengths_to_offsets(np.bincount(sequence_index))
    cumulative_tokens = lengths_to_offsets(size)
    offset = cumulative_tokens[:-1] - cumulative_tokens[first_chunk[sequence_index]]

    n_tokens = np.diff(cumulative_tokens[first_chunk])
    is_padded = pad_powers_of_two | (np.bitwise_count(n_tokens) > 1)
    sequence_offsets = lengths_to_offsets(np.where(is_padded, length, n_tokens))
    padded_ids = np.full(sequence_offsets[-1], pad_id, "<u4")
    source_offsets = lengths_to_offsets(doc_lengths)[doc_index] + start
    for dst, src, count in zip(
        sequence_offsets[sequence_index] + offset, source_offsets, size
    ):
        padded_ids[dst : dst + count] = token_ids[src : src + count]

    chunks = to_struct_array(
        doc_id=doc_ids.take(doc_index),
        start=start,
        length=size,
        doc_tokens=doc_lengths[doc_index],
        offset=offset,
    )
    return pa.table(
        {
            "sequence_id": first_sequence_id + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "token_ids": to_string_array(padded_ids, sequence_offsets * ID_BYTES).view(
                pa.binary()
            ),
            "pieces": to_list_array(chunks, first_chunk),
        }
    )

"""Exact deduplication that keeps the most frequent texts (heavy hitters) out of the shuffle.

1. Each task builds a Misra-Gries summary of its digests, and the summaries are merged
   (Agarwal et al., "Mergeable summaries"). With k counters, the merged summary contains every
   digest that occurs in more than 1 / (k + 1) of the rows.
2. A second pass computes each candidate's exact count and the id to keep.
3. The heavy hitters are broadcast, so their rows are resolved map-side.
4. All other rows are shuffled by digest. None of their groups can be large.

Texts are duplicates if they are identical after lower-casing A-Z; the largest ``doc_id`` is kept.
A null text is treated as empty. A null id ranks below any other id. Rows with the same id and text
all count towards the group size. An empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, desc, struct
from pyspark.sql.types import BinaryType

from starloom.llm.arrays import slice_texts, to_utf8_buffers
from starloom.scratch import materialize

# Number of counters per summary, which also caps the number of broadcast rows.
MAX_HEAVY_HITTERS = 10_000


def find_exact_duplicates(
    docs: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row."""
    digests_df = materialize(
        docs.select("doc_id", text_digest("text").alias("digest")), "digests"
    )
    heavy_hitters = broadcast(find_heavy_hitters(digests_df, counters))
    window = Window.partitionBy("digest")
    infrequent_df = digests_df.join(heavy_hitters, "digest", "left_anti").withColumns(
        {"keep_id": F.max("doc_id").over(window), "group_size": count("*").over(window)}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    resolved_df = digests_df.join(heavy_hitters, "digest").unionByName(infrequent_df)
    return resolved_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return exactly one row per text, with all columns, even if the retained row is repeated."""
    digests_df = docs.select(
        "doc_id", text_digest("text").alias("digest"), struct("*").alias("row")
    )
    heavy_hitters = find_heavy_hitters(
        materialize(digests_df.drop("row"), "digests"), counters
    )
    is_candidate = col("group_size").isNull() | col("doc_id").eqNullSafe(col("keep_id"))
    candidates = digests_df.join(broadcast(heavy_hitters), "digest", "left").where(
        is_candidate
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(desc("doc_id"))
    )
    return (
        candidates.select("row", row_number.alias("place"))
        .where("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests_df: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` duplicated digests, with exact ``keep_id`` and ``group_size``."""
    summaries = digests_df.select("digest").mapInArrow(
        partial(misra_gries, counters=counters), "digest binary, weight bigint"
    )
    # Merging subtracts the (k + 1)-th largest weight from all, so only the top k can remain.
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = (
        merged.orderBy(desc("weight"), "digest").limit(counters).select("digest")
    )
    exact_counts = (
        digests_df.join(
            broadcast(materialize(candidates, "candidates")), "digest", "left_semi"
        )
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return materialize(exact_counts.where("group_size > 1"), "winners")


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarise n digests in ``counters`` weights, undercounting by at most n / (counters + 1)."""
    digests = pa.array([], pa.binary())
    weights = np.zeros(0, np.int64)
    for batch in batches:
        encoded = pa.concat_arrays(
            [digests, batch["digest"].cast(pa.binary())]
        ).dictionary_encode()
        combined_weights = np.concatenate([weights, np.ones(len(batch), np.int64)])
        weights = np.bincount(encoded.indices.to_numpy(), combined_weights).astype(
            np.int64
        )
        if len(weights) > counters:
            weights -= np.partition(weights, -counters - 1)[-counters - 1]
        digests = encoded.dictionary.filter(weights > 0)
        weights = weights[weights > 0]
    yield pa.record_batch({"digest": digests, "weight": weights})


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the UTF-8 text with A-Z lower-cased. Spark's ``lower`` also affects non-ASCII."""
    return arrow_udf(_compute_digests, BinaryType())(text)


def _compute_digests(texts: pa.Array) -> pa.Array:
    digests = []
    for row_slice in slice_texts(texts):
        data, offsets = to_utf8_buffers(pc.ascii_lower(texts[row_slice]))
        digests += [
            sha256(data[start:end]).digest() for start, end in zip(offsets, offsets[1:])
        ]
    return pa.array(digests, pa.binary())

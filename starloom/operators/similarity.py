"""Find pairs of similar texts without an all-pairs comparison.

Similarity is the Jaccard index of the texts' trigrams. Banded MinHash LSH puts similar texts into
the same buckets (Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", chapter 3), and
exact similarity is computed only for texts that share a bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    row_number,
    size,
    transform,
    xxhash64,
)

from starloom.operators.frames import with_columns_no_pushdown
from starloom.operators.joins import blocked_join, lookup
from starloom.operators.sizes import estimate_task_count
from starloom.scratch import materialize

NGRAM_LENGTH = 3
_TRIGRAM_PATTERN = "(?s)(?=(...))."

# Probability of missing a pair exactly at the threshold. It drops quickly for more similar pairs.
FALSE_NEGATIVE_RATE = 0.002

# Buckets with more texts than this are split before comparison.
LARGE_BUCKET_THRESHOLD = 50

# Prevents floating-point error from excluding a trigram exactly on a prefix boundary.
_EPSILON = 1e-9


def find_similar_pairs(
    texts: DataFrame,
    threshold: float,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs ``id_a < id_b``, with both texts, whose ``similarity`` is at least ``threshold``.

    ``texts`` must have a unique ``id`` and a unique ``text`` of at least three code points.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
    repartitioned = texts.repartition(estimate_task_count(texts), "id")
    trigram_sets = materialize(
        repartitioned.select("id", "text", _hash_trigrams("text").alias("grams")),
        "grams",
    )
    pairs = candidates = materialize(
        _generate_candidate_pairs(trigram_sets, threshold, large_bucket_threshold),
        "candidates",
    )
    for side in "ab":
        suffixed = trigram_sets.toDF(
            *[f"{name}_{side}" for name in trigram_sets.columns]
        )
        pairs = lookup(pairs, suffixed, f"id_{side}", keys_from=candidates)
    return (
        with_columns_no_pushdown(
            pairs, {"common": size(array_intersect("grams_a", "grams_b"))}
        )
        .withColumn(
            "similarity", expr("common / (size(grams_a) + size(grams_b) - common)")
        )
        .where(col("similarity") >= threshold)
        .select("id_a", "id_b", "text_a", "text_b", "similarity")
    )


def _generate_candidate_pairs(
    trigram_sets: DataFrame, threshold: float, large_bucket_threshold: int
) -> DataFrame:
    """Pair each member of an LSH bucket with the bucket's indexed members, flagged by ``hosts``.

    All members are indexed unless the bucket exceeds ``large_bucket_threshold``.
    """
    band_keys = _minhash_band_keys(
        "grams", *_choose_lsh_params(trigram_sets.count(), threshold)
    )
    bucketed = materialize(
        trigram_sets.select("id", explode(band_keys).alias("bucket")), "buckets"
    )
    bucket_sizes = bucketed.groupBy("bucket").count().where("count > 1")
    shared_buckets = materialize(
        lookup(bucketed, bucket_sizes, "bucket"), "shared-buckets"
    )
    is_large = col("count") > large_bucket_threshold
    members = shared_buckets.where(~is_large).selectExpr(
        "id", "bucket", "true AS hosts"
    )
    if not shared_buckets.where(is_large).isEmpty():
        members = materialize(
            members.union(
                _split_buckets_by_prefix(
                    shared_buckets.where(is_large), trigram_sets, threshold
                )
            )
        )
    indexed_members = members.where("hosts").selectExpr("id AS host", "bucket")
    pairs = blocked_join(
        members, indexed_members, "bucket", expr("id < host OR NOT hosts")
    )
    return pairs.selectExpr(
        "least(id, host) AS id_a", "greatest(id, host) AS id_b"
    ).distinct()


def _hash_trigrams(text_column: str) -> Column:
    """Return the distinct trigrams as 64-bit hashes, which are much cheaper to compare than text."""
    trigrams = regexp_extract_all(text_column, lit(_TRIGRAM_PATTERN), 1)
    return array_distinct(transform(trigrams, lambda gram: xxhash64(gram)))


def _choose_lsh_params(num_texts: int, threshold: float) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band.

    Random collisions grow quadratically with the number of texts, so the band width grows with its
    logarithm. The number of bands then increases to maintain the false negative rate.
    """
    band_width = max(
        1, round(math.log(max(num_texts, 1_000)) / (-6 * math.log(threshold)))
    )
    return (
        math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log(1 - threshold**band_width)),
        band_width,
    )


def _minhash_band_keys(grams_column: str, num_bands: int, band_width: int) -> Column:
    """Return one key per band: the sum of the MinHash values of ``band_width`` random permutations."""
    odd_multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, band_width), dtype=np.uint64
        )
        | 1
    )

    @arrow_udf("array<bigint>")
    def band_keys(gram_hashes: pa.Array) -> pa.Array:
        values = gram_hashes.flatten().to_numpy().view(np.uint64)
        offsets = gram_hashes.offsets.to_numpy()
        keys = np.zeros((num_bands, len(gram_hashes)), np.uint64)
        for key, multipliers in zip(keys, odd_multipliers):
            for multiplier in multipliers:
                key += np.minimum.reduceat(
                    values * multiplier, offsets[:-1] - offsets[0]
                )
        output_offsets = np.arange(0, keys.size + 1, num_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(output_offsets, keys.T.ravel().view(np.int64))

    return band_keys(grams_column)


def _split_buckets_by_prefix(
    members: DataFrame, trigram_sets: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets by prefix filtering on each text's rarest trigrams. No similar pair is lost.

    At threshold t, two similar texts share at least a fraction t of the longer one's trigrams and
    2t / (1 + t) of the shorter one's. With trigrams sorted rarest first, at least that fraction of
    each text therefore lies at or after the first shared trigram (Xiao et al., "Efficient
    similarity joins for near duplicate detection"). Texts from the same template are thus indexed
    only under their distinguishing trigrams, unless they really are similar.
    """
    member_sets = trigram_sets.join(members.select("id").distinct(), "id")
    exploded_grams = materialize(
        member_sets.selectExpr("id", "size(grams) AS n", "explode(grams) AS gram")
    )
    rarity_rank = (
        row_number().over(Window.partitionBy("id").orderBy("count", "gram")) - 1
    )
    prefix_grams = (
        lookup(exploded_grams, exploded_grams.groupBy("gram").count(), "gram")
        .withColumn("rest", (col("n") - rarity_rank) / col("n") + _EPSILON)
        .where(col("rest") >= threshold)
    )
    in_index_prefix = col("rest") >= 2 * threshold / (1 + threshold)
    return members.join(prefix_grams, "id").select(
        "id", xxhash64("bucket", "gram"), in_index_prefix
    )

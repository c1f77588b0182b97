import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from starloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
    text_digest,
)
from tests.llm.corpus import ascii_lower, make_documents_df
from tests.support import values

LONG_TEXT = "long " * 500_000
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "Éa"),
    (4, "éa"),
    (5, "ÉA"),
    (6, LONG_TEXT + "a"),
    (7, LONG_TEXT + "b"),
]
SKEWED_ROWS = [
    (100 + n, "Hot" if n % 3 == 0 else f"text {n % 250}") for n in range(900)
]


@pytest.mark.parametrize("counters", [1, 5, 1000])
def test_result_is_independent_of_which_digests_are_broadcast(spark, counters):
    rows, expected = EDGE_CASE_ROWS + SKEWED_ROWS, []
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(ascii_lower(text), []).append(doc_id)
    for text, ids in ids_by_text.items():
        digest = sha256(text.encode()).digest()
        expected += [
            (doc_id, max(ids), len(ids), doc_id == max(ids), digest) for doc_id in ids
        ]
    docs = make_documents_df(spark, rows)
    assert values(find_exact_duplicates(docs, counters)) == sorted(expected)
    deduplicated = drop_exact_duplicates(docs, counters)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == sorted(
        (max(ids),) for ids in ids_by_text.values()
    )


def test_finds_heavy_hitter_with_exact_keep_id_and_count(spark):
    digests = make_documents_df(spark, SKEWED_ROWS).select(
        "doc_id", text_digest("text").alias("digest")
    )
    heavy_hitters = values(find_heavy_hitters(digests, counters=3))
    assert (sha256(b"hot").digest(), 997, 300) in heavy_hitters and len(
        heavy_hitters
    ) <= 3


def test_misra_gries_undercount_is_within_error_bound():
    rng = random.Random(0)
    stream = [b"%d" % int(rng.paretovariate(0.6)) for _ in range(5_000)]
    batches = pa.table({"digest": stream}).to_batches(max_chunksize=70)
    (summary,) = misra_gries(iter(batches), counters=9)
    estimated_counts = dict(zip(*summary.to_pydict().values()))
    assert len(estimated_counts) <= 9
    assert all(
        0 <= count - estimated_counts.get(item, 0) <= 500
        for item, count in Counter(stream).items()
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    assert values(find_exact_duplicates(docs).drop("digest")) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
    ]
    assert values(drop_exact_duplicates(docs), "doc_id", "text") == [
        (None, "b"),
        (1, "a"),
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()

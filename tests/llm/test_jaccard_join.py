import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starloom.llm import jaccard_join, shingles
from starloom.llm.jaccard_join import (
    JoinTuning,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from starloom.llm.signatures import compute_signatures
from starloom.llm.tiles import count_token_overlaps, find_spanning_edges
from tests.llm.corpus import ascii_lower, make_documents_df, generate_text
from tests.support import values

# Small enough that a few hundred rows exercise every token frequency class, block splitting
# and pruning of oversized buckets.
SMALL_JOIN_TUNING = JoinTuning(
    class_bounds=(3, 20), block_sets=7, crowd_sets=12, group_bytes=8_000
)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"e{rng.randrange(3)}"]
    return " ".join(words)


def make_corpus() -> list[tuple]:
    texts = [
        None,
        "",
        " \n",
        " \n",
        "one",
        "ONE",
        "one two",
        "two one",
        "a a a a a a",
        "a a a a",
    ]
    texts += [
        apply_random_edits(generate_text(1, 70), seed, seed % 4) for seed in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(seed // 4 + 9, 20 + seed // 4), seed, seed % 3)
        for seed in range(120)
    ]
    texts += [
        " ".join(generate_text(2, 200).split()[start : start + 60])
        for start in range(0, 100, 4)
    ]
    texts += [generate_text(seed, 25, vocabulary=2) for seed in range(40)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-5))


def brute_force_jaccard_join(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> tuple[dict, list[tuple]]:
    sets = {}
    for doc_id, text in rows:
        words = ascii_lower(text).split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        sets[doc_id] = {tuple(words[start : start + shingle_size]) for start in starts}
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    return sets, [
        pair for pair in pairs if pair[3] and 100 * pair[2] >= threshold_pct * pair[3]
    ]


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("threshold", ["9/20", "7/10", "17/20", "1"])
def test_similar_sets_always_share_a_signature(threshold):
    rng, threshold, similar_count = random.Random(0), Fraction(threshold), 0
    for _ in range(4_000):
        universe = [rng.getrandbits(64) for _ in range(rng.randrange(1, 150))]
        token_classes = dict(
            zip(universe, sorted(rng.choices([1, 2, 3], [1, 5, 25], k=len(universe))))
        )
        drop_rate = rng.random() * (1 - threshold)
        pair = [
            [token for token in universe if rng.random() >= drop_rate] for _ in range(2)
        ]
        smaller, larger = sorted(pair, key=len)
        if smaller and len({*smaller} & {*larger}) >= threshold * len(
            {*smaller, *larger}
        ):
            similar_count += 1
            smaller_sigs, larger_sigs = (
                compute_signatures(
                    tokens,
                    [token_classes[token] for token in tokens],
                    len(tokens),
                    threshold,
                    3,
                )
                for tokens in (smaller, larger)
            )
            assert any(
                as_smaller and signature in larger_sigs
                for signature, as_smaller in smaller_sigs.items()
            )
    assert similar_count > 1_000


def test_frequent_tokens_are_indexed_only_in_a_bounded_number_of_combinations():
    rng = random.Random(0)
    tokens = [rng.getrandbits(63) for _ in range(20_000)]
    signatures = compute_signatures(
        tokens, [1] * 10 + [2] * 990 + [3] * 19_000, 20_000, Fraction(4, 5), 3
    )
    assert signatures.keys() & set(tokens) == set(tokens[:10])
    assert len(signatures) < 3 * len(tokens)


def test_document_frequencies_are_independent_of_lookup_batching(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_KEYS_AT_ONCE", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    docs_df = make_documents_df(
        session, [(n, f"all pair{n // 2} own{n}") for n in range(64)]
    )
    selected_df = docs_df.select("doc_id", shingles.text_key(), lit(1).alias("bytes"))
    levels_df = shingles.summarize_sets(
        docs_df,
        selected_df,
        1,
        lambda *args: pa.table({"level": args[-1].astype(int)}),
        "level bigint",
        5,
    )
    assert values(levels_df) == [
        (shingles.frequency_level(n),) for n in (1, 2, 64) for _ in range(64)
    ]


def test_token_overlaps_and_spanning_edges():
    rng = np.random.default_rng(0)
    sets = [rng.choice(9_000, 4_000, replace=False).astype(np.uint64) for _ in range(5)]
    expected = [[len(set(sets[a]) & set(sets[b])) for b in (2, 3, 4)] for a in (0, 1)]
    assert (
        count_token_overlaps(sets, np.array([0, 1]), np.array([2, 3, 4])).tolist()
        == expected
    )

    edges = rng.integers(0, 200, (180, 2))
    components = find_connected_components(range(200), edges)
    spanning_edges = edges[find_spanning_edges(*edges.T, 200)]
    assert find_connected_components(range(200), spanning_edges) == components
    assert len(spanning_edges) == 200 - len(set(components.values()))


@pytest.mark.parametrize(
    "words, percent, tuning", [(4, 85, JoinTuning()), (3, 70, SMALL_JOIN_TUNING)]
)
def test_pairs_match_brute_force(spark, words, percent, tuning):
    rows = make_corpus()
    members_df, pairs_df = find_similar_pairs(
        make_documents_df(spark, rows), words, percent / 100, tuning
    )
    min_id_by_text = {
        text: doc_id for doc_id, text in reversed(rows) if text and text.strip()
    }
    expected_classes = [
        (doc_id, min_id_by_text.get(text, doc_id)) for doc_id, text in rows
    ]
    assert values(members_df, "doc_id", "class_id") == expected_classes
    distinct_rows = sorted((doc_id, text) for text, doc_id in min_id_by_text.items())
    assert (
        values(pairs_df) == brute_force_jaccard_join(distinct_rows, words, percent)[1]
    )


def test_groups_match_brute_force_with_oversized_buckets_and_no_broadcasts(at_scale):
    sets, edges = brute_force_jaccard_join(make_corpus(), 4, 85)
    expected = [
        (node, len(sets[node]), label)
        for node, label in find_connected_components(sets, edges).items()
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(at_scale, make_corpus()), 4, 0.85, SMALL_JOIN_TUNING
    )
    assert values(groups_df.drop("class_id")) == expected


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []
    original_verify = jaccard_join.verified_links

    def verify_spy(tiles_df, *args, **kwargs):
        for tile in tiles_df.collect():
            comparison_counts.append(len(tile.left) * len(tile.right or tile.left))
        return original_verify(tiles_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "verified_links", verify_spy)
    docs_df = make_documents_df(
        spark, [(n, f"{generate_text(0, 80)} own{n}") for n in range(1_000)]
    )
    groups_df = find_near_duplicate_groups(docs_df, tuning=JoinTuning(crowd_sets=100))
    assert values(groups_df, "component_id") == [(0,)] * 1_000
    assert sum(comparison_counts) < 3_000


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = generate_text(3, 100_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, apply_random_edits(long_text, 0, 50)),
        (3, long_text[: len(long_text) // 2]),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (None, long_text), (4, None), (5, None), (6, "x"), (6, "y")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in values(deduplicated_df, "doc_id")] == [
        None,
        1,
        1,
        3,
        4,
        5,
        6,
        6,
    ]


def test_handles_exact_duplicates_spread_across_otherwise_empty_groups(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(0, 50)) for n in range(300)] + [(300, "")]
    )
    members_df, pairs_df = find_similar_pairs(docs_df, tuning=SMALL_JOIN_TUNING)
    assert values(members_df) == [*((n, 46, 0) for n in range(300)), (300, 0, 300)]
    assert pairs_df.isEmpty()


def test_skewed_doc_id_is_shingled_only_once(either_spark, monkeypatch):
    shingled_ids = []
    original_summarize = jaccard_join.summarize_sets

    def summarize_spy(df, *args):
        shingled_ids.extend(values(df, "doc_id"))
        return original_summarize(df, *args)

    monkeypatch.setattr(jaccard_join, "summarize_sets", summarize_spy)
    rows = [(1, f"{generate_text(0, 80)} own{n % 3}") for n in range(900)] + [
        (2, generate_text(0, 80)),
        (3, "x"),
    ]
    members_df, pairs_df = find_similar_pairs(make_documents_df(either_spark, rows))
    assert shingled_ids == values(members_df, "doc_id") == [(1,), (2,), (3,)]
    assert values(pairs_df) == [(1, 2, 76, 77)]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_similar_pairs(make_documents_df(spark, []), threshold=0)

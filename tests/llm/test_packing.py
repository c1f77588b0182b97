import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.packing import (
    default_tokenizer_path,
    first_fit_decreasing,
    pack_documents,
    assign_random_groups,
)
from starloom.llm.tokenizing import CachingEncoder
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import values

TEXT_FRAGMENTS = [
    *"aZé1 \n\t.'!\xa0\u2003\x85\x1c日😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    capacities, expected = [20] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        expected[item] = next(
            bin_id
            for bin_id, remaining in enumerate(capacities)
            if remaining >= sizes[item]
        )
        capacities[expected[item]] -= sizes[item]
    assert (
        dict(enumerate(first_fit_decreasing(np.array(sizes), 20).tolist())) == expected
    )


@pytest.mark.parametrize(
    "memo_bytes, normalizer",
    [(1 << 20, None), (300, None), (300, {"type": "Lowercase"})],
)
def test_caching_encoder_matches_reference_tokenizer(memo_bytes, normalizer):
    base_config = json.loads(Path(default_tokenizer_path()).read_text(encoding="utf-8"))
    config_json = json.dumps(base_config | {"normalizer": normalizer})
    encoder = CachingEncoder(config_json, memo_bytes)
    reference = Tokenizer.from_str(config_json)
    rng = random.Random(1)
    for _ in range(10):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(300)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_documents_can_be_reconstructed_from_densely_packed_sequences(spark, tokenizer):
    texts = [
        None,
        "",
        generate_text(0, 30_000),
        *(generate_text(n, 1 + n * 7 % 90) for n in range(600)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    options = {"length": 128, "end_id": 9, "pad_id": 7, "group_bytes": 100_000}
    sequences = pack_documents(docs_df, default_tokenizer_path(), **options).collect()

    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        position = 0
        for piece in sequence.pieces:
            assert piece.offset == position
            position += piece.length
            pieces_by_doc[piece.doc_id, piece.doc_tokens][piece.start] = ids[
                piece.offset : position
            ]
        assert position == sequence.n_tokens and ids[position:] == [7] * (
            128 - position
        )
    assert len(pieces_by_doc) == len(texts)
    for (doc_id, doc_tokens), pieces_by_start in pieces_by_doc.items():
        expected = tokenizer.encode(
            texts[doc_id] or "", add_special_tokens=False
        ).ids + [9]
        assert doc_tokens == len(expected)
        assert pieces_by_start == {
            start: expected[start : start + 128] for start in range(0, doc_tokens, 128)
        }

    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert len({sequence.sequence_id >> 32 for sequence in sequences}) > 3
    assert sum(sequence.n_tokens for sequence in sequences) > 0.97 * 128 * len(
        sequences
    )


@pytest.mark.parametrize("words, width", [(0, 1), (3, 4), (4, 16), (15, 16)])
def test_padding_can_be_disabled_for_power_of_two_lengths(
    spark, tokenizer, words, width
):
    options = {"length": 16, "pad_id": 7, "pad_powers_of_two": False}
    docs_df = make_documents_df(spark, [(1, " the" * words)])
    (sequence,) = pack_documents(docs_df, default_tokenizer_path(), **options).collect()
    ids = tokenizer.encode(" the" * words, add_special_tokens=False).ids + [0]
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == ids + [7] * (
        width - words - 1
    )


def test_group_assignment_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 10)) for n in range(100)])

    def run_packing(df, seed):
        sequences_df = pack_documents(
            df, default_tokenizer_path(), seed=seed, group_bytes=8_000
        )
        return values(sequences_df, "sequence_id", "token_ids")

    assert (
        run_packing(docs_df, 1)
        == run_packing(docs_df.repartition(7), 1)
        != run_packing(docs_df, 2)
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "b")])
    (sequence,) = pack_documents(docs_df, default_tokenizer_path()).collect()
    assert [piece.doc_id for piece in sequence.pieces] == [1, 1, None]
    assert pack_documents(
        make_documents_df(spark, []), default_tokenizer_path()
    ).isEmpty()


def test_heavily_duplicated_row_does_not_skew_groups(either_spark):
    rows = [(None, generate_text(0, 10))] * 2_000 + [
        (n, generate_text(n, 10)) for n in range(1_000)
    ]
    docs_df = make_documents_df(either_spark, rows)
    group_sizes = Counter(values(assign_random_groups(docs_df, 0, 50_000), "group"))
    assert len(group_sizes) > 15 and max(group_sizes.values()) < 1.5 * len(rows) / len(
        group_sizes
    )

    sequences = pack_documents(
        docs_df, default_tokenizer_path(), group_bytes=50_000
    ).collect()
    piece_counts = Counter(
        piece.doc_id for sequence in sequences for piece in sequence.pieces
    )
    assert piece_counts == Counter(doc_id for doc_id, _ in rows)

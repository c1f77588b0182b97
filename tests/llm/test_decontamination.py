import random

import pytest

from starloom.llm import documents as document_tables
from starloom.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_contaminated_passages,
)
from starloom.llm.positional_index import build_index, read_index, write_index
from tests.llm.corpus import make_documents_df, generate_text, with_clashing_columns
from tests.support import make_df, values

BENCHMARK_SCHEMA = "item_id bigint, text string"


def find_minimal_matches(words: list[str], phrase: list[str], slop: int) -> list[range]:
    def contains_phrase(start: int, end: int) -> bool:
        remaining_words = iter(words[start:end])
        return all(word in remaining_words for word in phrase)

    return [
        range(start, end)
        for start in range(len(words))
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        )
        if contains_phrase(start, end)
        and not contains_phrase(start + 1, end)
        and not contains_phrase(start, end - 1)
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_stored_index_search_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    docs = [(n, generate_text(n, rng.randrange(40), vocabulary=7)) for n in range(60)]
    items = [(n, generate_text(-n - 100, n % 9, vocabulary=8)) for n in range(30)]
    write_index(
        build_index(make_documents_df(spark, docs), shard_bytes=400),
        str(tmp_path / "index"),
    )
    index = read_index(spark, str(tmp_path / "index"))
    passages = find_contaminated_passages(
        index, make_df(spark, BENCHMARK_SCHEMA, items), 4, slop, block_bytes=3_000
    )

    expected = set()
    for item_id, item_text in items:
        words = item_text.split()
        for start in range(max(len(words) - 3, bool(words))):
            for doc_id, text in docs:
                for match in find_minimal_matches(
                    text.split(), words[start : start + 4], slop
                ):
                    expected |= {(doc_id, str(item_id), position) for position in match}
    actual = [
        (doc_id, item_id, position)
        for doc_id, item_id, *span, _ in values(passages)
        for position in range(*span)
    ]
    assert sorted(actual) == sorted(expected)


def test_reports_spans_and_item_ids_including_edge_cases(either_spark):
    items = [
        (10, "a b c d"),
        (9, "C, d; e!"),
        (9, "c d e"),
        (2, "Éx"),
        (None, "z z z"),
        (3, None),
    ]
    rows = [
        (1, "x A-b_c d e x a b c"),
        (2, "éx a b"),
        (3, "c Éx"),
        (3, "c Éx"),
        (4, None),
        (5, ""),
        (6, "z z z z"),
        (7, "y " * 1_500_000 + "b c d"),
        (None, "b c d"),
    ]
    docs = make_documents_df(either_spark, rows)
    benchmark = with_clashing_columns(make_df(either_spark, BENCHMARK_SCHEMA, items))
    result = measure_contamination(docs, benchmark, window=3).toArrow()
    assert values(result, "doc_id", "n_words", "n_hit", "item_ids") == [
        (None, 3, 3, ["10"]),
        (1, 10, 8, ["10", "9"]),
        (2, 3, 0, []),
        (3, 2, 1, ["2"]),
        (3, 2, 1, ["2"]),
        (4, 0, 0, []),
        (5, 0, 0, []),
        (6, 4, 4, []),
        (7, 1_500_003, 3, ["10"]),
    ]
    assert [{"start": 1, "end": 6}, {"start": 7, "end": 10}] in result[
        "spans"
    ].to_pylist()
    clean_docs = drop_contaminated(docs, benchmark, window=3)
    assert clean_docs.columns == docs.columns and values(clean_docs, "doc_id") == [
        (2,),
        (4,),
        (5,),
    ]


def test_keeps_clean_rows_sharing_an_id_with_a_contaminated_row(either_spark):
    rows = [
        (doc_id, text) for doc_id in (None, 1) for text in ("clean", "x a b c", None)
    ]
    docs = make_documents_df(either_spark, rows)
    benchmark = make_df(either_spark, BENCHMARK_SCHEMA, [(1, "a b c")])
    assert values(
        measure_contamination(docs, benchmark), "doc_id", "n_words", "n_hit"
    ) == [
        (doc_id, *counts) for doc_id in (None, 1) for counts in ((0, 0), (1, 0), (4, 3))
    ]
    assert values(drop_contaminated(docs, benchmark), "doc_id", "text") == [
        (doc_id, text) for doc_id in (None, 1) for text in (None, "clean")
    ]


def test_handles_long_document_with_many_matches(spark):
    docs = make_documents_df(spark, [(1, "the end " * 200_000)])
    result = measure_contamination(docs, make_df(spark, BENCHMARK_SCHEMA, [(1, "The")]))
    assert values(result.selectExpr("n_hit", "size(spans)")) == [(200_000, 200_000)]


def test_drops_contaminated_rows_when_ids_exceed_broadcast_limit(at_scale, monkeypatch):
    monkeypatch.setattr(document_tables, "MOST_BROADCAST_IDS", 0)
    docs = make_documents_df(at_scale, [(1, "a b"), (2, "b a"), (None, "c")])
    clean_docs = drop_contaminated(
        docs, make_df(at_scale, BENCHMARK_SCHEMA, [(1, "a b")])
    )
    assert values(clean_docs, "doc_id") == [(None,), (2,)]


@pytest.mark.parametrize("items", [[], [(1, "?")], [(1, "b")]])
def test_handles_empty_tables_and_texts(spark, items):
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    assert measure_contamination(make_documents_df(spark, []), benchmark).isEmpty()
    result = measure_contamination(
        make_documents_df(spark, [(1, "a"), (2, "")]), benchmark
    )
    assert values(result) == [(1, 1, [], 0, []), (2, 0, [], 0, [])]

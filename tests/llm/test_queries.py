"""Test the queries and the corpus pipeline against the sample tables."""

import re
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import queries, statements
from starloom.llm.packing import default_tokenizer_path
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import make_arrow_table, assert_matches_sql, values


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def read_stored_rows(dataset_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return values(pq.read_table(f"{dataset_dir}/{table_name}.parquet"), *columns)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_documents, statements.EXACT_DUPLICATES_SQL),
        (queries.near_duplicate_documents, statements.NEAR_DUPLICATES_SQL),
        (queries.contaminated_documents, statements.CONTAMINATION_SQL),
    ],
    ids=["exact", "near", "contaminated"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder).toArrow(), statement, folder)


def test_page_texts_match_article_elements(spark, folder):
    expected = []
    for page_id, html in read_stored_rows(folder, "pages", "page_id", "html"):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        expected.append(
            (page_id, " ".join(unescape(re.sub("<[^>]*>", " ", article)).split()))
        )
    assert values(queries.page_texts(spark, folder), "page_id", "text") == expected


def test_packed_pieces_contain_every_token_exactly_once(spark, folder):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in read_stored_rows(folder, "documents", "doc_id", "text"):
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    pieces = queries.packed_pieces(spark, folder).toArrow()
    assert values(pieces, *pieces.column_names[:5]) == expected
    assert sum(row[2] for row in expected) > 0.99 * 1024 * len(
        pieces["sequence_id"].unique()
    )


def test_detects_license_notices(spark, folder):
    license_by_notice = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0-only",
        "MIT License": "MIT",
    }
    actual = dict(
        values(queries.document_licenses(spark, folder), "doc_id", "licenses")
    )
    for doc_id, text in read_stored_rows(folder, "documents", "doc_id", "text"):
        expected = ",".join(
            name for notice, name in license_by_notice.items() if notice in text
        )
        assert actual[doc_id] == (
            expected or "All-Rights-Reserved" * ("All rights reserved" in text)
        )


def test_archived_page_digests_match_source_html(spark, folder):
    expected = [
        (page_id, len(html.encode()), b32encode(sha1(html.encode()).digest()).decode())
        for page_id, html in read_stored_rows(folder, "pages", "page_id", "html")
    ]
    result_df = queries.archived_pages(spark, folder)
    assert values(result_df, "page_id", "payload_bytes", "payload_digest") == expected


def test_quality_model_accuracy_on_holdout_set(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    labels = dict(read_stored_rows(dataset_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in values(
        queries.document_quality(spark, dataset_dir)
    ):
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
        if held_out and doc_id in labels:
            confusion_matrix[labels[doc_id], predicted] += 1
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        > 0.94 * confusion_matrix.total()
    )


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    # The clean, low-quality, duplicate and contaminated texts are all synthetic.
    texts = {
        n: generate_text(n, 90).replace(" ", " " if n % 4 else "### ")
        for n in range(120)
    }
    texts[200] = texts[1]
    texts[201] = texts[2] + " w1 w2"
    texts[202] = generate_text(202, 70) + " " + generate_text(-999, 20)
    schema = "doc_id bigint, text string, lang string"
    labels = [(n, min(n % 4, 1)) for n in range(99)]
    tables = {
        "documents": make_arrow_table(schema, [*texts.items(), (3, texts[3])]),
        "labels": make_arrow_table("doc_id bigint, quality int", labels),
        "benchmark": make_arrow_table(
            "item_id bigint, text string", [(0, generate_text(-999, 30))]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    docs_df = with_clashing_columns(spark.createDataFrame(tables["documents"]))
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = spark.createDataFrame(
            stage(spark, docs_df, str(tmp_path)).toArrow()
        )
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_counts = Counter(values(docs_df, "doc_id")) - Counter(
            values(filtered_df, "doc_id")
        )
        dropped_ids_by_stage.append([doc_id for (doc_id,) in dropped_counts])
        docs_df = filtered_df
    assert dropped_ids_by_stage == [list(range(0, 120, 4)), [1, 3], [201], [202]]

    packed_ids_df = corpus_pipeline.run(spark, str(tmp_path)).selectExpr(
        "explode(doc_ids)"
    )
    assert values(packed_ids_df) == values(docs_df, "doc_id")


@pytest.mark.parametrize(
    "rows, packed", [([], []), ([(1, None), (2, ""), (None, "a")], [None, 2])]
)
def test_pipeline_handles_empty_tables_and_nulls(spark, tmp_path, rows, packed):
    pq.write_table(
        make_arrow_table("doc_id bigint, text string", rows),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", []), tmp_path / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", []),
        tmp_path / "benchmark.parquet",
    )
    packed_ids_df = corpus_pipeline.run(spark, str(tmp_path)).selectExpr(
        "explode(doc_ids)"
    )
    assert [doc_id for (doc_id,) in values(packed_ids_df)] == packed

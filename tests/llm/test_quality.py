import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.boosting import BoostingParams, fit_boosted_trees
from starloom.llm.quality import (
    drop_low_quality,
    quality_score,
    read_quality_model,
    write_quality_model,
    train_quality_model,
)
from starloom.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id bigint, quality int"

# Every third text is a synthetic low-quality example.
TEXTS = [
    generate_text(n, 40).replace(" ", "$$$ ") if n % 3 == 0 else generate_text(n, 40)
    for n in range(300)
]
LABEL_ROWS = [(n, int(n % 3 > 0)) for n in range(200)]


def test_text_statistics_are_independent_of_other_rows_in_batch():
    text = "Go go GO é!\nok\nok"
    stats = compute_text_statistics(pa.array(["ok", None, text, "", "ok ok"]))
    assert not stats[[1, 3]].any()
    assert (stats[2] == compute_text_statistics(pa.array([text]))[0]).all()
    expected = {
        "characters": 17,
        "upper_case_share": 3 / 17,
        "words": 6,
        "doubled_word_share": 3 / 6,
        "top_word_share": 2 / 6,
        "repeated_pair_share": 1 / 5,
        "lines": 3,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    stats_by_name = dict(zip(STATISTIC_NAMES, stats[2].tolist()))
    assert {name: stats_by_name[name] for name in expected} == pytest.approx(expected)


def test_trees_learn_interaction_and_vectorized_scoring_matches_tree_traversal():
    rows = np.random.default_rng(0).random((6_000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(int)
    model = fit_boosted_trees(rows[:3_000], labels[:3_000], BoostingParams(trees=30))
    probabilities = model.probabilities(rows)
    assert ((probabilities > 0.5) == labels)[3_000:].mean() > 0.98

    for row, probability in zip(rows[-20:], probabilities[-20:]):
        margin = model.bias
        for features, thresholds, leaves in zip(*model[:3]):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


@pytest.mark.parametrize("most_examples", [100, 1000])
def test_drops_only_low_quality_documents(either_spark, most_examples):
    docs_df = make_documents_df(
        either_spark, [*enumerate(TEXTS), (1, TEXTS[1]), (None, TEXTS[2])]
    )
    invalid_labels = [
        (200, None),
        (201, 0),
        (201, 1),
        (202, 7),
        (None, 0),
        (999, 0),
        LABEL_ROWS[0],
    ]
    model = train_quality_model(
        docs_df,
        make_df(either_spark, LABELS_SCHEMA, LABEL_ROWS + invalid_labels),
        most_examples,
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [
        (None,),
        (1,),
        *((n,) for n in range(300) if n % 3),
    ]


def test_saved_model_preserves_scores_and_rejects_feature_mismatch(spark, tmp_path):
    docs_df = make_documents_df(spark, enumerate(TEXTS))
    model_path = tmp_path / "model"
    model = train_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, LABEL_ROWS))
    write_quality_model(spark, model, str(model_path))
    loaded_model = read_quality_model(spark, str(model_path))
    scores = [
        values(docs_df.select("doc_id", quality_score(m)))
        for m in (model, loaded_model)
    ]
    assert scores[0] == scores[1]

    outdated_path = tmp_path / "older"
    outdated_path.write_text(
        model_path.read_text().replace("symbol_share", "sign_share")
    )
    with pytest.raises(ValueError, match="other statistics"):
        read_quality_model(spark, str(outdated_path))


def test_text_statistics_do_not_truncate_long_texts():
    clean_text = "word " * 600_000
    stats = compute_text_statistics(
        pa.array([clean_text, clean_text + "$" * len(clean_text)])
    )
    assert stats[:, STATISTIC_NAMES.index("symbol_share")].tolist() == [0, 0.5]


def test_scores_default_to_one_half_without_training_data(spark):
    model = train_quality_model(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    docs_df = make_documents_df(spark, [(1, None), (2, ""), (3, "a")])
    assert values(docs_df.select(quality_score(model))) == [(0.5,)] * 3
    assert drop_low_quality(make_documents_df(spark, []), model).isEmpty()

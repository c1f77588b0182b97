"""Score document quality with gradient-boosted trees over full-text statistics.

The model is trained on a bounded sample of labelled documents. It is only a few kilobytes of
arrays, so scoring needs no shuffle. Scores depend only on the text.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, xxhash64

from starloom.files import HadoopFileSystem
from starloom.llm.arrays import to_list_array
from starloom.llm.boosting import (
    BoostingParams,
    GradientBoostedTrees,
    fit_boosted_trees,
)
from starloom.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from starloom.scratch import materialize

# Maximum number of labelled documents used for training. This bounds both the broadcast of their
# ids and the features collected to the driver.
MAX_TRAINING_EXAMPLES = 50_000

# Documents scoring below this are rejected. It is set under 0.5 to keep borderline documents.
QUALITY_THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_TRAINING_EXAMPLES,
    params: BoostingParams = BoostingParams(),
) -> GradientBoostedTrees:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from text, joining on ``doc_id``.

    Null, conflicting and unmatched labels are ignored, and duplicate ids count once. With no
    training examples, the model always predicts 0.5.
    """
    sampled_labels_df = broadcast(_sample_labels(docs, labels, max_examples))
    features_col = arrow_udf(_extract_features, "array<float>")("text").alias(
        "statistics"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels_df, "doc_id")
        .select("doc_id", "quality", features_col)
        .groupBy("doc_id", "quality")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_boosted_trees(
        features.reshape(-1, len(STATISTIC_NAMES)),
        examples["quality"].to_numpy(),
        params,
    )


def write_quality_model(
    spark: SparkSession, model: GradientBoostedTrees, path: str
) -> None:
    """Write the model to a new JSON file so that other corpora can be scored without labels."""
    arrays = {
        name: np.asarray(array).tolist() for name, array in model._asdict().items()
    }
    HadoopFileSystem(spark).write_text(
        path, json.dumps({"statistics": list(STATISTIC_NAMES), **arrays})
    )


def read_quality_model(spark: SparkSession, path: str) -> GradientBoostedTrees:
    """A stored model. One that was fitted on other statistics than today's is refused."""
    model_data = json.loads(HadoopFileSystem(spark).read_text(path))
    if model_data.pop("statistics") != list(STATISTIC_NAMES):
        raise ValueError(
            f"{path} was fitted on other statistics, and must be trained again"
        )
    bias = model_data.pop("bias")
    return GradientBoostedTrees(
        bias=bias, **{name: np.array(array) for name, array in model_data.items()}
    )


def quality_score(
    model: GradientBoostedTrees, text_col: Column | str = "text"
) -> Column:
    """Return the predicted probability of label 1. Null text is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_text_statistics(texts)))

    return arrow_udf(score_batch, "double")(text_col)


def drop_low_quality(
    docs: DataFrame, model: GradientBoostedTrees, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns."""
    return docs.where(quality_score(model) >= threshold)


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether ``doc_id`` hashes to the held-out test fold, one of ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def _sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` valid labels by taking the lowest ``doc_id`` hashes."""
    consistent_df = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where("quality = highest")
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    valid_df = consistent_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    valid_df = materialize(
        valid_df.select("doc_id", "quality", sample_key.alias("draw")), "labels"
    )
    # Prefilter so the final top-k task does not receive ``max_examples`` rows from every partition.
    candidates_df = valid_df.where(col("draw") * valid_df.count() <= 2 * max_examples)
    return candidates_df.orderBy("draw", "doc_id").limit(max_examples).drop("draw")


def _extract_features(texts: pa.Array) -> pa.Array:
    return to_list_array(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTIC_NAMES),
    )

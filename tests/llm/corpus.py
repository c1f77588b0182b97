"""Helpers for building small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "digest",
    "row",
    "group",
    "key",
    "place",
    "keep_id",
    "score",
    "size",
    "_salt",
    "a.b",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows with extra conflicting columns."""
    return with_clashing_columns(make_df(spark, DOCS_SCHEMA, rows).repartition(3))

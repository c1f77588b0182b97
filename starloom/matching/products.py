"""Match products by exact name, as the loads do, and by fuzzy name to find what the loads miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length, lit, zeroifnull

from starloom.functions.text import ascii_lower, normalize_spaces
from starloom.model.feeds import SALES
from starloom.operators.joins import blocked_join, lookup
from starloom.operators.similarity import NGRAM_LENGTH, find_similar_pairs
from starloom.scratch import materialize_if_large
from starloom.staging.cleaning import clean_text


def resolve_product_names(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Match sales records to products by name, returning the lowest product id and match count."""
    matches = products.groupBy("product_name").agg(
        F.min("product_id").alias("product_id"), count("*").alias("match_count")
    )
    names = sales.select(
        "file_name", "line_no", clean_text(SALES.field("product_name"))
    )
    return lookup(names, matches, "product_name", "left").select(
        *names.columns, "product_id", zeroifnull("match_count").alias("match_count")
    )


def find_near_duplicates(products: DataFrame, threshold: float) -> DataFrame:
    """Return product pairs whose names have a trigram similarity of at least ``threshold``.

    Case and extra spaces are ignored. Names are deduplicated before comparison, and products with
    identical names are never missed.
    """
    normalized_name = normalize_spaces(ascii_lower("product_name"))
    product_names = products.select("product_id", normalized_name.alias("text")).where(
        length("text") >= NGRAM_LENGTH
    )
    product_names = materialize_if_large(product_names, "names")
    distinct_names = product_names.groupBy("text").agg(
        F.min("product_id").alias("id"), count("*").alias("bearers")
    )
    exact_matches = distinct_names.where("bearers > 1").select("text", "text", lit(1.0))
    pairs = (
        find_similar_pairs(distinct_names, threshold)
        .select("text_a", "text_b", "similarity")
        .union(exact_matches)
    )
    with_first_id = blocked_join(product_names.toDF("one", "text_a"), pairs, "text_a")
    dedup_condition = expr("text_a <> text_b OR one < other")
    return blocked_join(
        product_names.toDF("other", "text_b"), with_first_id, "text_b", dedup_condition
    ).selectExpr(
        "least(one, other) AS product_a",
        "greatest(one, other) AS product_b",
        "similarity",
    )

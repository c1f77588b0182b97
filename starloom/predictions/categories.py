"""Predict a product's category from its name, description and price using weighted naive Bayes.

Brands, colours and boilerplate occur in every category, and their noise would outweigh the few
informative terms. Each term is therefore weighted by how strongly it indicates a single category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    log1p,
    max_by,
    struct,
    transform,
    zeroifnull,
)

from starloom.concurrency import run_in_parallel
from starloom.functions.money import price_band
from starloom.functions.scores import deterministic_sum
from starloom.functions.text import words
from starloom.operators.joins import blocked_join, lookup
from starloom.scratch import materialize, materialize_if_large

# Smoothing pseudo-count: each category's term frequencies include this many average products.
_PRIOR_PRODUCTS = 10

# Smoothing pseudo-count that prevents rare terms from getting a high weight.
_PRIOR_PAIRS = 3


def predict_categories(
    labeled_products: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Train on ``labeled_products`` and add ``predicted_category_id`` to ``new_products``.

    Products with no informative terms fall back to the largest category, or null if none exists.
    """
    category_sizes, term_counts = run_in_parallel(
        labeled_products.sparkSession,
        lambda: materialize(
            labeled_products.groupBy("category_id").agg(F.count("*").alias("size"))
        ),
        lambda: materialize(
            _terms(labeled_products, "category_id")
            .groupBy("term", "category_id")
            .count()
        ),
    )
    ((num_products, same_category_pairs, fallback_category),) = category_sizes.agg(
        zeroifnull(F.sum("size")),
        zeroifnull(F.sum(_pair_count(col("size")))),
        _top_category(col("size")),
    ).collect()
    weights = _compute_term_weights(
        term_counts,
        together_by_chance=same_category_pairs
        / max(num_products * (num_products - 1), 1),
    )
    terms = materialize(
        lookup(_terms(new_products, "product_id"), weights, "term"), "terms"
    )

    # With this smoothing, all terms unseen in a category have the same penalty. Only observed
    # (term, category) pairs need rows, and the penalty is applied for all terms at the end.
    count_to_prior_ratio = (
        col("count") / col("overall") * num_products / _PRIOR_PRODUCTS
    )
    unseen_penalty = log(_PRIOR_PRODUCTS / (col("size") + _PRIOR_PRODUCTS))
    evidence = (
        blocked_join(terms, term_counts, "term")
        .groupBy("product_id", "category_id")
        .agg(
            deterministic_sum(col("weight") * log1p(count_to_prior_ratio)).alias(
                "evidence"
            )
        )
    )
    total_weights = terms.groupBy("product_id").agg(
        deterministic_sum(col("weight")).alias("weight")
    )
    top_categories = (
        lookup(
            evidence.join(total_weights, "product_id"),
            category_sizes,
            "category_id",
            keys_from=term_counts,
        )
        .groupBy("product_id")
        .agg(
            _top_category(
                log("size") + col("evidence") + col("weight") * unseen_penalty
            ).alias("best")
        )
    )
    predicted = coalesce("best", lit(fallback_category)).alias("predicted_category_id")
    return new_products.join(top_categories, "product_id", "left").select(
        *new_products.columns, predicted
    )


def _terms(products: DataFrame, id_column: str) -> DataFrame:
    """Explode each product into its distinct name tokens, description tokens and price band."""
    name_terms = transform(
        words("product_name"), lambda word: concat(lit("name:"), word)
    )
    description_terms = words(coalesce("product_description", lit("")))
    price_terms = array(concat(lit("price:"), price_band("price")))
    terms = array_distinct(concat(name_terms, description_terms, price_terms))
    return products.select(id_column, explode(terms).alias("term"))


def _compute_term_weights(
    term_counts: DataFrame, together_by_chance: float
) -> DataFrame:
    """Weight each term by the fraction of its same-category product pairs not explained by chance.

    Terms without a positive weight are dropped.
    """
    total_count = F.sum("count")
    observed = F.sum(_pair_count(col("count")))
    expected = _pair_count(total_count) * together_by_chance
    weight = 1 - (expected + _PRIOR_PAIRS) / (observed + _PRIOR_PAIRS)
    weights = term_counts.groupBy("term").agg(
        total_count.alias("overall"), weight.alias("weight")
    )
    return materialize_if_large(weights.where("weight > 0"), "weights")


def _pair_count(count: Column) -> Column:
    return count.cast("double") * (count - 1)


def _top_category(score: Column) -> Column:
    return max_by("category_id", struct(score, -col("category_id")))

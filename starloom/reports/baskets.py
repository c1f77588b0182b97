"""Market basket analysis. A basket is the set of products one customer orders on one day.

Pair counting is quadratic in basket size. Three optimisations reduce the cost while keeping the
results exact:

* Products below the minimum support are pruned first, since none of their pairs can be frequent.
* A pair that occurs in at least n baskets is still found if each product skips its n - 1 largest.
  Candidate generation therefore skips each product's largest bulk baskets, and only the resulting
  candidates are looked up in them. A few very large baskets then add only linear cost.
* The remaining bulk baskets are paired with a blocked join, which spreads them over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from starloom.operators.frames import explode_both_orderings
from starloom.operators.joins import blocked_join, lookup
from starloom.scratch import materialize, materialize_if_large

_BASKET_KEYS = ["customer_id", "order_date"]
_PAIR_KEYS = ["product_a", "product_b"]

# A basket with more products than this is a bulk order.
BULK_PRODUCTS = 100

# Approximate cost of looking up a pair in the skipped baskets, relative to counting it once.
LOOKUP_COST = 4


def find_frequent_pairs(orders: DataFrame, min_baskets: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    items = materialize(
        orders.select(*_BASKET_KEYS, "product_id").distinct(), "basket-items"
    )
    basket_stats = _collect_basket_stats(items)
    support = items.groupBy("product_id").count().where(col("count") >= min_baskets)
    support = materialize_if_large(support, "support")
    frequent_items = materialize_if_large(
        lookup(items, support, "product_id", "left_semi"), "frequent"
    )
    if basket_stats.largest > BULK_PRODUCTS:
        pairs = _count_pairs_with_bulk_pruning(frequent_items, min_baskets)
    else:
        pairs = _count_pairs(frequent_items)
    pairs_with_support = pairs = materialize(
        pairs.where(col("baskets_both") >= min_baskets), "pairs"
    )
    for side in "ab":
        side_support = support.toDF(f"product_{side}", f"baskets_{side}")
        pairs_with_support = lookup(
            pairs_with_support, side_support, f"product_{side}", keys_from=pairs
        )
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    lift = col("baskets_both").cast("double") * basket_stats.baskets / lift_denominator
    return pairs_with_support.select(
        *_PAIR_KEYS, "baskets_both", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _compute_basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy(_BASKET_KEYS).agg(count("*").alias("size"))


def _collect_basket_stats(items: DataFrame) -> Row:
    """Collect basket count (``baskets``), max size (``largest``) and pairing cost (``work``)."""
    stats = _compute_basket_sizes(items).selectExpr(
        "count(*) AS baskets",
        "max(size) AS largest",
        "sum(double(size) * (size - 1)) AS work",
    )
    return stats.fillna(0).first()


def _count_pairs(items: DataFrame) -> DataFrame:
    left, right = (items.withColumnRenamed("product_id", name) for name in _PAIR_KEYS)
    cooccurrences = blocked_join(
        left, right, _BASKET_KEYS, col("product_a") < col("product_b")
    )
    return cooccurrences.groupBy(_PAIR_KEYS).agg(count("*").alias("baskets_both"))


def _count_pairs_with_bulk_pruning(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return exact counts for a superset of the frequent pairs, pruning bulk baskets if cheaper."""
    bulk_baskets = materialize(
        _compute_basket_sizes(items).where(col("size") > BULK_PRODUCTS), "bulk-baskets"
    )
    size_window = Window.partitionBy("product_id").orderBy(desc("size"), *_BASKET_KEYS)
    ranked_items = lookup(items, bulk_baskets, _BASKET_KEYS).withColumn(
        "place", row_number().over(size_window)
    )
    skipped_items = materialize(
        ranked_items.where(col("place") < min_baskets).select(items.columns)
    )
    remaining_items = materialize(items.join(skipped_items, items.columns, "left_anti"))
    if (
        _collect_basket_stats(remaining_items).work * LOOKUP_COST
        > _collect_basket_stats(items).work
    ):
        return _count_pairs(items)
    candidate_pairs = materialize(_count_pairs(remaining_items), "met-pairs")
    return (
        candidate_pairs.union(
            _find_skipped_cooccurrences(candidate_pairs, skipped_items, items).select(
                *_PAIR_KEYS, lit(1)
            )
        )
        .groupBy(_PAIR_KEYS)
        .agg(F.sum("baskets_both").alias("baskets_both"))
    )


def _find_skipped_cooccurrences(
    pairs: DataFrame, skipped_items: DataFrame, items: DataFrame
) -> DataFrame:
    """For each pair, return the baskets that contain both products but were skipped for either."""
    directed_pairs = pairs.select(
        *_PAIR_KEYS, explode_both_orderings(*_PAIR_KEYS).alias("skipper", "product_id")
    )
    candidates = lookup(
        directed_pairs,
        skipped_items.withColumnRenamed("product_id", "skipper"),
        "skipper",
    )
    return (
        lookup(candidates, items, items.columns, "left_semi")
        .select(*_PAIR_KEYS, *_BASKET_KEYS)
        .distinct()
    )

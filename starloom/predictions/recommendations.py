"""Recommend products that a customer has not purchased yet.

Purchases are too sparse to model per product, but not per category. The model therefore follows
category transitions, from the categories a customer buys to those other customers buy directly before
or after them, and takes the most popular products in each. Only consecutive purchases are counted,
which keeps the cost linear regardless of how much one customer buys.

A product's score is the customer's affinity for its category times its share of that category's
purchases. The ranking within a category is thus the same for every customer, and the exact top N can
be found among the highest-ranked products of a few categories.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from starloom.concurrency import run_in_parallel
from starloom.operators.frames import explode_both_orderings, union_all
from starloom.operators.joins import blocked_join, lookup
from starloom.operators.keys import with_dense_key
from starloom.operators.timeline import Timeline
from starloom.predictions import reach
from starloom.scratch import materialize

# Customers are scored in groups of about this many purchases.
GROUP_PURCHASES = 100_000

# Each group receives the shares of this many ranks per requested recommendation. Deeper ranks are
# treated as potential candidates.
_KNOWN_RANKS = 4

# Pickle the module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(reach)


def recommend_top_n(orders: DataFrame, top_n: int) -> DataFrame:
    """Recommend ``top_n`` products per customer in ``orders``, which must include ``category_id``.

    If the model yields too few candidates, the most popular products fill the list. A list is
    shorter than ``top_n`` only if the customer has purchased all other products.
    """
    purchases = orders.groupBy("customer_id", "product_id", "category_id").agg(
        F.min("order_date").alias("since")
    )
    purchases = materialize(purchases, "purchases")
    buyer_counts = purchases.groupBy("category_id", "product_id").agg(
        count("*").alias("buyers")
    )
    global_ranking, category_rankings, transitions = run_in_parallel(
        orders.sparkSession,
        lambda: with_dense_key(buyer_counts, "rank", [desc("buyers"), "product_id"]),
        lambda: _rank_products_in_category(buyer_counts),
        lambda: _count_category_transitions(purchases),
    )
    candidate_ranks = _places_in_reach(purchases, transitions, category_rankings, top_n)
    scored = (
        lookup(candidate_ranks, category_rankings, ["category_id", "place"])
        .selectExpr("customer_id", "product_id", "liking * share AS score")
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    model_recommendations = materialize(
        _top_n_per_group(scored, "customer_id", col("score"), top_n), "recommended"
    )
    all_candidates = (
        model_recommendations.select("customer_id", "product_id", "score")
        .union(
            _popular_fallback_candidates(
                purchases, model_recommendations, global_ranking, top_n
            )
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    recommendations = _top_n_per_group(
        all_candidates, "customer_id", col("score"), top_n
    )
    return recommendations.select("customer_id", "position", "product_id")


def _count_category_transitions(purchases: DataFrame) -> DataFrame:
    """Count how often a purchase in ``category_id`` directly precedes or follows one in ``target``."""
    both_directions = explode_both_orderings(
        "category_id", "previous.category_id"
    ).alias("category_id", "target")
    timeline = Timeline.of(purchases, "customer_id", ["since", "product_id"])
    transitions = timeline.with_neighbours("category_id").where(isnotnull("previous"))
    return materialize(
        transitions.select(both_directions).groupBy("category_id", "target").count()
    )


def _rank_products_in_category(buyer_counts: DataFrame) -> DataFrame:
    """Add each product's ``share`` of category ``purchases`` and its 1-based rank (``place``)."""
    numbered = with_dense_key(
        buyer_counts, "number", ["category_id", desc("buyers"), "product_id"]
    )
    category_stats = numbered.groupBy("category_id").agg(
        F.min("number").alias("first"), F.sum("buyers").alias("purchases")
    )
    ranked = lookup(numbered, category_stats, "category_id").withColumns(
        {"place": expr("number - first + 1"), "share": expr("buyers / purchases")}
    )
    return materialize(ranked, "shelves")


def _places_in_reach(
    purchases: DataFrame,
    transitions: DataFrame,
    category_rankings: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return the product ranks in each category that could be in each customer's top N.

    The transition matrix is nearly dense, so joining customers to transitions would produce
    hundreds of rows per customer. Instead, each customer group receives the transitions from its
    categories once, along with the target categories' top shares, and sums affinities in its task.
    """
    known_ranks = _KNOWN_RANKS * top_n
    top_products = category_rankings.where(col("place") <= known_ranks).groupBy(
        col("category_id").alias("target")
    )
    top_products = top_products.agg(
        min_by("product_id", "place").alias("product_id"),
        sort_array(collect_list("share"), asc=False).alias("shares"),
    )
    transition_weights = lookup(
        transitions.dropna(), category_rankings.where("place = 1"), "category_id"
    ).selectExpr("category_id", "target", "count / purchases AS chance")
    transition_weights = materialize(transition_weights, "chances")
    # With many categories, use larger groups so replicated transitions never outnumber purchases.
    num_groups = 1 + purchases.count() // max(
        GROUP_PURCHASES, transition_weights.count()
    )
    grouped = purchases.withColumn(
        "group", pmod(xxhash64("customer_id"), lit(num_groups))
    )
    purchase_counts = grouped.groupBy("group", "customer_id", "category_id").agg(
        count("*").alias("owned")
    )
    group_categories = materialize(
        grouped.select("group", "category_id").distinct(), "visited"
    )
    group_transitions = blocked_join(
        group_categories, transition_weights, "category_id"
    )
    model = union_all(
        [
            group_transitions,
            group_transitions.select("group", "target")
            .distinct()
            .join(top_products, "target"),
        ]
    )

    output_schema = purchase_counts.selectExpr(
        "customer_id", "category_id", "0D AS liking", "0L AS depth"
    ).schema
    cogrouped = purchase_counts.groupBy("group").cogroup(model.groupBy("group"))
    depths = cogrouped.applyInArrow(
        lambda group_counts, group_model: reach.compute_candidate_depths(
            group_counts, group_model, top_n, known_ranks
        ),
        output_schema.toNullable(),
    )
    return materialize(depths, "reach").selectExpr(
        "customer_id", "category_id", "liking", "explode(sequence(1, depth)) AS place"
    )


def _popular_fallback_candidates(
    purchases: DataFrame,
    recommendations: DataFrame,
    global_ranking: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return at least the ``top_n`` most popular unpurchased products for each incomplete list.

    These lie within ``top_n`` ranks after the start of the global ranking or a purchased product.
    """
    complete_customers = recommendations.where(col("position") == top_n).select(
        "customer_id"
    )
    fallback_purchases = materialize(
        lookup(purchases, complete_customers, "customer_id", "left_anti"), "short-lists"
    )
    ranks = global_ranking.select("product_id", "rank")
    purchased_ranks = lookup(fallback_purchases, ranks, "product_id").select(
        "customer_id", "rank"
    )
    start_ranks = purchased_ranks.union(
        fallback_purchases.select("customer_id", lit(0)).distinct()
    )
    next_ranks = explode(sequence(col("rank") + 1, col("rank") + top_n))
    unpurchased_ranks = start_ranks.select(
        "customer_id", next_ranks.alias("rank")
    ).subtract(purchased_ranks)
    return lookup(unpurchased_ranks, ranks, "rank").select(
        "customer_id", "product_id", -col("rank")
    )


def _top_n_per_group(
    rows: DataFrame, group_column: str, score: Column, top_n: int
) -> DataFrame:
    """Keep the ``top_n`` rows per group. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(group_column).orderBy(score.desc(), "product_id")
    )
    return rows.withColumn("position", rank).where(col("position") <= top_n)

"""Revenue and order metrics by category and period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    quarter,
    row_number,
    struct,
    trunc,
    unix_date,
    weekofyear,
    year,
    zeroifnull,
)

from starloom.functions.dates import iso_year, week_start
from starloom.functions.money import sum_money
from starloom.model.table import MONEY_TOTAL
from starloom.operators.joins import lookup

# 2**13 HyperLogLog registers give a standard error of 1.2%, in about 4 KB per sketch.
_SKETCH_BITS = 13

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def with_category(
    orders: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``category_id`` of each order's product."""
    return lookup(
        orders, products.select("product_id", "category_id"), "product_id", how
    )


def compute_revenue_rollup(
    orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up order count, revenue and exact distinct buyers by category name, year and quarter.

    A distinct count under ROLLUP would shuffle the orders once per level. Instead, orders are
    pre-aggregated to one row per customer, category and quarter, regardless of order volume. Flags
    mark each customer's first row per category and year, per category, and overall. Counting those
    flags gives the distinct buyers at each subtotal level.
    """
    category_names = categories.select("category_id", "category_name")
    orders_with_category = lookup(
        with_category(orders, products), category_names, "category_id"
    )
    levels = ("category_name", "year", "quarter")
    customer_window = Window.partitionBy("customer_id").orderBy(*levels)

    def is_first_in_group(*columns: str) -> Column:
        return ~lag(struct(*columns)).over(customer_window).eqNullSafe(struct(*columns))

    customer_quarters = (
        orders_with_category.withColumns(
            {"year": year("order_date"), "quarter": quarter("order_date")}
        )
        .groupBy("customer_id", *levels)
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("amount"))
        .withColumns(
            {
                "new_in_year": is_first_in_group("category_name", "year"),
                "new_in_category": is_first_in_group("category_name"),
                "new": is_first_in_group("customer_id"),
            }
        )
    )
    rollup_level = bit_count(grouping_id())
    buyer_counts = array(
        count("*"), *map(count_if, ("new_in_year", "new_in_category", "new"))
    )
    return (
        customer_quarters.rollup(*levels)
        .agg(
            get(lit(["quarter", "year", "category", "total"]), rollup_level).alias(
                "level"
            ),
            F.sum("orders").alias("order_count"),
            sum_money("amount").alias("revenue"),
            get(buyer_counts, rollup_level).alias("buyers"),
        )
        .select("level", *levels, "order_count", "revenue", "buyers")
    )


def rank_top_products(orders: DataFrame, products: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by revenue per category and year.

    Orders are aggregated before the join, which reduces a hot product key to a few rows. Spark
    keeps only each task's top rows per group before it shuffles for the ranking.
    """
    yearly_sales = orders.groupBy(year("order_date").alias("year"), "product_id").agg(
        sum_money("total_amount").alias("revenue"), count("*").alias("order_count")
    )
    rank_window = Window.partitionBy("year", "category_id").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        yearly_sales.join(products, "product_id")
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select(
            "year",
            "category_id",
            "position",
            "product_id",
            "product_name",
            "revenue",
            "order_count",
        )
    )


def compute_weekly_trend(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue per category and ISO week, with previous-week and rolling four-week totals.

    The windows use range frames in days, so a week without orders counts as 0 within a frame
    rather than being skipped.
    """
    week_window = Window.partitionBy("category_id").orderBy(unix_date("week_start"))

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        frame_revenue = F.sum("revenue").over(
            week_window.rangeBetween(start_offset, end_offset)
        )
        return zeroifnull(frame_revenue).cast(MONEY_TOTAL)

    return (
        with_category(orders, products)
        .groupBy("category_id", week_start("order_date").alias("week_start"))
        .agg(sum_money("total_amount").alias("revenue"))
        .select(
            "category_id",
            "week_start",
            iso_year("week_start").alias("iso_year"),
            weekofyear("week_start").alias("week_of_year"),
            "revenue",
            sum_revenue_between(-7, -7).alias("previous_revenue"),
            sum_revenue_between(-21, 0).alias("revenue_4_weeks"),
        )
    )


def estimate_distinct_buyers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category, by month and over all time (period 'all').

    Orders are scanned once: the all-time estimate merges the monthly HyperLogLog sketches.
    """
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        with_category(orders, products)
        .groupBy("category_id", trunc("order_date", "month").alias("month"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("period", explode(periods))
        .groupBy("category_id", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_amount_quantiles(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order amounts per category and year using quantile sketches."""
    quantiles = percentile_approx("total_amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        with_category(orders, products)
        .groupBy("category_id", year("order_date").alias("year"))
        .agg(
            count("*").alias("order_count"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
    )

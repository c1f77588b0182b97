"""Estimate the price elasticity of demand.

The estimate uses only within-product variation. If price had no effect, a product's orders would be
distributed over its price periods like shop-wide orders, which controls for seasonality and growth.
Elasticity measures how far they shift towards the cheaper periods instead. It is the score estimator
of a Poisson regression on log price with product fixed effects, and is accurate for typical price
changes of tens of percent. Periods in which the product had no orders are included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    log,
    unix_date,
    when,
    zeroifnull,
)

from starloom.history.as_of import daily_validity_intervals, join_validity_intervals
from starloom.operators.joins import lookup
from starloom.scratch import materialize

# An estimate more than this many standard errors from 0 is significant at 95% confidence.
_SIGNIFICANCE_Z_SCORE = 1.96


def estimate_price_elasticities(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Estimate each category's percentage change in orders for a 1% price increase.

    Only products with orders and at least two prices are included. Refunds are excluded.
    ``response`` is 'falls' or 'rises' if the estimate is significant, and 'unclear' otherwise.
    """
    demand = orders.where("total_amount >= 0")
    intervals = daily_validity_intervals(versions, "category_id", "price").where(
        "price > 0"
    )
    order_counts = (
        join_validity_intervals(demand, intervals, "inner")
        .groupBy("product_id", "first_day")
        .count()
    )
    exposures = _with_exposure(intervals, demand).where("exposure > 0")
    periods = exposures.join(order_counts, ["product_id", "first_day"], "left")

    def weighted_mean(value: Column, weight_column: str) -> Column:
        return F.sum(value * col(weight_column)) / F.sum(weight_column)

    log_price = log("price")
    expected_log_price = weighted_mean(log_price, "exposure")
    product_stats = (
        periods.groupBy("category_id", "product_id")
        .agg(
            F.sum("count").alias("orders"),
            (F.min("price") < F.max("price")).alias("repriced"),
            (weighted_mean(log_price, "count") - expected_log_price).alias("lean"),
            (
                weighted_mean(log_price * log_price, "exposure")
                - expected_log_price * expected_log_price
            ).alias("spread"),
        )
        .where("repriced AND orders > 0 AND spread > 0")
    )
    fisher_information = F.sum(expr("orders * spread"))
    elasticity = F.sum(expr("orders * lean")) / fisher_information
    standard_error = fisher_information**-0.5
    response = (
        when(elasticity < -_SIGNIFICANCE_Z_SCORE * standard_error, "falls")
        .when(elasticity > _SIGNIFICANCE_Z_SCORE * standard_error, "rises")
        .otherwise("unclear")
    )
    return product_stats.groupBy("category_id").agg(
        count("*").alias("repriced_products"),
        F.sum("orders").alias("order_count"),
        F.round(elasticity, 4).alias("elasticity"),
        F.round(standard_error, 4).alias("standard_error"),
        response.alias("response"),
    )


def _with_exposure(intervals: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``exposure``, the shop-wide order count in each interval, using daily running totals."""
    boundaries = intervals.selectExpr(
        "explode(array(first_day, end_day)) AS day", "0 AS orders"
    )
    by_day = boundaries.union(orders.select(unix_date("order_date"), lit(1))).groupBy(
        "day"
    )
    # This unpartitioned window stays small because there is only one row per distinct day.
    preceding_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    running_totals = materialize(
        by_day.agg(zeroifnull(F.sum(F.sum("orders")).over(preceding_days)).alias("n"))
    )
    joined = lookup(intervals, running_totals.toDF("first_day", "before"), "first_day")
    joined = lookup(
        joined, running_totals.toDF("end_day", "by_end"), "end_day", keys_from=intervals
    )
    return joined.select(
        *intervals.columns, (col("by_end") - col("before")).alias("exposure")
    )

"""Customer value (RFM) and cohort retention reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    months_between,
    trunc,
    zeroifnull,
)

from starloom.functions.money import sum_money
from starloom.operators.keys import with_descending_rank


def compute_rfm_summary(
    customers: DataFrame, orders: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each customer's recency, frequency, monetary value and overall revenue rank."""
    order_stats = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        count_distinct("order_date").alias("order_days"),
        sum_money("total_amount").alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    summary = customers.join(order_stats, "customer_id", "left").select(
        "customer_id",
        *[
            zeroifnull(name).alias(name)
            for name in ("order_count", "order_days", "revenue")
        ],
        "first_order",
        "last_order",
        datediff(lit(as_of_date), "last_order").alias("days_since_last"),
    )
    return with_descending_rank(summary, "revenue_rank", "revenue", "customer_id")


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts defined by first order month.

    Partitions of both windows have one row per month, so the number of months bounds their size.
    """
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        orders.groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"), sum_money("amount").alias("revenue"))
        .select(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )

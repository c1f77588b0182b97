"""Daily backlog of unshipped orders.

Orders are not exploded into one row per day outstanding. An order changes its category's metrics
on at most three days: when it is placed, becomes overdue and is shipped. The backlog is the
cumulative sum of those deltas, aggregated to one row per category and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    greatest,
    lead,
    lit,
    unix_date,
    zeroifnull,
)

from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.scratch import materialize

OVERDUE_AFTER_DAYS = 7

# Sentinel later than any real date, in days since the Unix epoch.
_NEVER_SHIPPED_DAY = 2**30

# Bin size in days for the range join between backlog intervals and report days.
_BLOCK_DAYS = 16


def compute_daily_backlog(
    orders: DataFrame, shipments: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the count, value and age of unshipped orders per category on each day with any order.

    An order is in the backlog from its order date (inclusive) to its earliest non-null shipment
    date (exclusive).
    """
    report_days = materialize(
        orders.select(unix_date("order_date").alias("day")).distinct(), "days"
    )
    ((last_day,),) = report_days.agg(zeroifnull(F.max("day"))).collect()
    intervals = _build_backlog_intervals(
        _aggregate_wait_intervals(orders, shipments, products)
    ).where(f"since <= {last_day}")

    def block_index_expr(day_expr: str) -> str:
        return f"floor({day_expr} / {_BLOCK_DAYS})"

    blocks_expr = f"sequence({block_index_expr('since')}, {block_index_expr(f'least(until - 1, {last_day})')})"
    candidates = intervals.selectExpr("*", f"explode({blocks_expr}) AS block").join(
        report_days.selectExpr("day", f"{block_index_expr('day')} AS block"), "block"
    )
    return candidates.where("since <= day AND day < until").select(
        date_from_unix_date("day").alias("day"),
        "category_id",
        "waiting_orders",
        col("waiting_amount").cast("decimal(20,2)"),
        "overdue_orders",
        date_from_unix_date("oldest").alias("oldest_order_date"),
    )


def _aggregate_wait_intervals(
    orders: DataFrame, shipments: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate order count and amount by category, ``placed`` day and ``shipped`` day."""
    first_shipments = shipments.groupBy("order_id").agg(
        F.min("shipment_date").alias("first_shipped")
    )
    orders_with_category = lookup(
        orders, products.select("product_id", "category_id"), "product_id"
    )
    wait_intervals = (
        orders_with_category.join(first_shipments, "order_id", "left")
        .groupBy(
            "category_id",
            unix_date("order_date").alias("placed"),
            coalesce(unix_date("first_shipped"), lit(_NEVER_SHIPPED_DAY)).alias(
                "shipped"
            ),
        )
        .agg(count("*").alias("orders"), F.sum("total_amount").alias("amount"))
    )
    return materialize(wait_intervals.where("placed < shipped"), "waits")


def _build_backlog_intervals(wait_intervals: DataFrame) -> DataFrame:
    """Return each category's backlog metrics per interval ``[since, until)`` between changes."""
    due_day_expr = f"placed + {OVERDUE_AFTER_DAYS}"
    overdue_count_expr = f"IF({due_day_expr} < shipped, orders, 0)"
    deltas = wait_intervals.selectExpr(
        "category_id",
        f"""stack(3,
            placed, orders, amount, 0L,
            least({due_day_expr}, shipped), 0L, NULL, {overdue_count_expr},
            shipped, -orders, -amount, -{overdue_count_expr}) AS (since, orders, amount, overdue)""",
    )
    # A day's orders become the oldest in the backlog once all earlier orders have shipped.
    order_day_window = Window.partitionBy("category_id").orderBy("placed")
    prior_max_ship_day = F.max(F.max("shipped")).over(
        order_day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_order_changes = (
        wait_intervals.groupBy("category_id", "placed")
        .agg(
            greatest("placed", prior_max_ship_day).alias("since"),
            F.max("shipped").alias("shipped"),
        )
        .where("since < shipped")
    )
    change_day_window = Window.partitionBy("category_id").orderBy("since")
    intervals = (
        union_all([deltas, oldest_order_changes])
        .groupBy("category_id", "since")
        .agg(
            lead("since").over(change_day_window).alias("until"),
            F.sum(F.sum("orders")).over(change_day_window).alias("waiting_orders"),
            F.sum(F.sum("amount")).over(change_day_window).alias("waiting_amount"),
            F.sum(F.sum("overdue")).over(change_day_window).alias("overdue_orders"),
            F.max(F.max("placed")).over(change_day_window).alias("oldest"),
        )
    )
    return intervals.where("waiting_orders > 0")

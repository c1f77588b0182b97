"""Forecast weekly orders per category.

A forecast multiplies the shop's recent order volume by a seasonal index and the category's share.
The index compares the same week in prior years with the baseline period before it. Seasonality is
estimated shop-wide because a single category's weekly counts are mostly noise. Only high-volume
categories deviate from it, to the extent that their share in that week differed from their average.

Days are offsets from the first forecast day, so historical days are negative.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, struct, when

from starloom.scratch import materialize

# Lookback window for the shop's baseline order volume.
_BASELINE_DAYS = 182

_DAYS_PER_YEAR = 365.2425

# Order count at which category and shop-wide seasonality have equal weight.
_PRIOR_ORDERS = 1_000


def forecast_weekly_demand(orders: DataFrame, first_day: date, weeks: int) -> DataFrame:
    """Forecast ``weeks`` weeks from historical ``orders``, which must include ``category_id``.

    Any orders already placed in the forecast weeks are reported as ``actual_orders``.
    """
    day_offset = datediff("order_date", lit(first_day)).alias("day")
    daily_counts = materialize(
        orders.groupBy("category_id", day_offset).count(), "daily-orders"
    )
    daily_totals = dict(
        daily_counts.where("day < 0").groupBy("day").sum("count").collect()
    )
    share = _sum_orders_when(col("day") < 0) / max(sum(daily_totals.values()), 1)

    def forecast_week(start: int) -> Column:
        prior_year_weeks = [
            range(offset + start, offset + start + 7)
            for offset in _prior_year_offsets(daily_totals)
        ]
        in_prior_year_weeks = col("day").isin(
            [day for week in prior_year_weeks for day in week if day in daily_totals]
        )
        expected_orders = share * _sum_orders_in_periods(daily_totals, prior_year_weeks)
        category_seasonality = (
            _sum_orders_when(in_prior_year_weeks) + _PRIOR_ORDERS
        ) / (expected_orders + _PRIOR_ORDERS)
        return struct(
            lit(first_day + timedelta(start)).alias("week_start"),
            _sum_orders_when(col("day").between(start, start + 6)).alias(
                "actual_orders"
            ),
            (
                share
                * category_seasonality
                * _forecast_total_orders(daily_totals, start)
            ).alias("forecast_orders"),
        )

    return (
        daily_counts.groupBy("category_id")
        .agg(
            F.min("day").alias("since"),
            array([forecast_week(7 * week) for week in range(weeks)]).alias("weeks"),
        )
        .where("since < 0")
        .select("category_id", inline("weeks"))
    )


def _prior_year_offsets(daily_totals: Mapping[int, int]) -> list[int]:
    """Return the day offset of the forecast start in each prior year, back to the first order."""
    num_years = ceil(-min(daily_totals, default=0) / _DAYS_PER_YEAR)
    return [-round(year * _DAYS_PER_YEAR) for year in range(1, num_years + 1)]


def _forecast_total_orders(daily_totals: Mapping[int, int], start: int) -> float:
    """Forecast total orders for the week from ``start``, with seasonality if a prior year exists."""
    first_order_day = min(daily_totals, default=-1)
    baseline_days = min(_BASELINE_DAYS, -round(_DAYS_PER_YEAR) - first_order_day)
    year_offsets = [
        offset
        for offset in _prior_year_offsets(daily_totals)
        if first_order_day + baseline_days <= offset <= -start - 7
    ]
    prior_baseline_orders = _sum_orders_in_periods(
        daily_totals, [range(offset - baseline_days, offset) for offset in year_offsets]
    )
    if not prior_baseline_orders:
        baseline_days = min(_BASELINE_DAYS, -first_order_day)
        return (
            7
            * _sum_orders_in_periods(daily_totals, [range(-baseline_days, 0)])
            / baseline_days
        )
    same_week_orders = _sum_orders_in_periods(
        daily_totals,
        [range(offset + start, offset + start + 7) for offset in year_offsets],
    )
    return (
        _sum_orders_in_periods(daily_totals, [range(-baseline_days, 0)])
        * same_week_orders
        / prior_baseline_orders
    )


def _sum_orders_in_periods(
    daily_totals: Mapping[int, int], periods: Sequence[range]
) -> int:
    return sum(daily_totals.get(day, 0) for period in periods for day in period)


def _sum_orders_when(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))

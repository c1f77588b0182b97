"""Score an order's risk of shipping late using features available at order time.

The model adds weekday and month effects to the product's log-odds. Most products have too few
orders for a reliable estimate, so rates are smoothed hierarchically: a product's towards its supplier
and price band, a supplier's towards its country, and those towards the global rate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnotnull,
    lit,
    month,
    weekday,
    zeroifnull,
)

from starloom.functions.money import price_band
from starloom.functions.scores import logistic, logit
from starloom.operators.joins import lookup
from starloom.scratch import materialize, materialize_if_large

# An order is late if it is first shipped more than this many days after it was placed.
SHIPPING_SLA_DAYS = 3

# Order count at which a group's observed rate and its prior have equal weight.
_PRIOR_ORDERS = {
    "weekday": 50,
    "month": 50,
    "price_band": 50,
    "country": 100,
    "supplier_id": 30,
    "product_id": 60,
}


def with_lateness(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add a ``late`` flag, which is null for orders without a dated shipment."""
    first_shipments = shipments.groupBy("order_id").agg(
        F.min("shipment_date").alias("first_shipped")
    )
    is_late = datediff("first_shipped", "order_date") > SHIPPING_SLA_DAYS
    return orders.join(first_shipments, "order_id", "left").select(
        *orders.columns, is_late.alias("late")
    )


def predict_late_risk(
    orders: DataFrame, products: DataFrame, suppliers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``risk`` for orders on or after ``cutoff``, training on earlier ``late`` labels."""
    orders = materialize(
        orders.select("order_id", "product_id", "order_date", "late"), "lateness"
    )
    date_features = {"weekday": weekday("order_date"), "month": month("order_date")}
    orders = orders.withColumns(date_features)
    training_orders = orders.where((col("order_date") < cutoff) & isnotnull("late"))
    training_orders = training_orders.withColumns(
        {"orders": lit(1), "delays": col("late").cast("int")}
    )
    date_counts = materialize(
        _aggregate_counts(training_orders, "weekday", "month"), "lateness-by-day"
    )
    ((order_count, late_count),) = _aggregate_counts(date_counts).fillna(0).collect()
    global_rate = lit((late_count + 1) / (order_count + 2))

    orders_to_score = orders.where(col("order_date") >= cutoff)
    scored = lookup(
        orders_to_score,
        _compute_product_rates(training_orders, products, suppliers, global_rate),
        "product_id",
        "left",
    )
    for feature in date_features:
        scored = lookup(
            scored,
            _compute_group_rates(date_counts, feature, global_rate),
            feature,
            "left",
        )
    risk = _combine_rates(global_rate, "product_id_rate", "weekday_rate", "month_rate")
    return scored.select("order_id", "late", risk.alias("risk"))


def _compute_product_rates(
    training_orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    global_rate: Column,
) -> DataFrame:
    countries = suppliers.select("supplier_id", "country")
    band = price_band("price").alias("price_band")
    product_features = products.select("product_id", "supplier_id", band)
    product_counts = materialize(
        lookup(product_features, countries, "supplier_id", "left")
        .join(_aggregate_counts(training_orders, "product_id"), "product_id", "left")
        .fillna({"orders": 0, "delays": 0}),
        "lateness-by-product",
    )
    supplier_counts = _aggregate_counts(product_counts, "supplier_id", "country")
    supplier_rates = lookup(
        supplier_counts,
        _compute_group_rates(product_counts, "country", global_rate),
        "country",
        "left",
        keys_from=product_counts,
    ).select(
        "supplier_id",
        _smoothed_rate("supplier_id", coalesce("country_rate", global_rate)),
    )
    joined = lookup(
        product_counts,
        _compute_group_rates(product_counts, "price_band", global_rate),
        "price_band",
    )
    joined = lookup(joined, supplier_rates, "supplier_id", keys_from=product_counts)
    prior_rate = _combine_rates(global_rate, "supplier_id_rate", "price_band_rate")
    return materialize(
        joined.select("product_id", _smoothed_rate("product_id", prior_rate)),
        "product-rates",
    )


def _aggregate_counts(counts: DataFrame, *group_columns: str) -> DataFrame:
    return counts.groupBy(*group_columns).agg(
        *[F.sum(name).alias(name) for name in ("orders", "delays")]
    )


def _compute_group_rates(
    counts: DataFrame, group_column: str, prior_rate: Column
) -> DataFrame:
    return materialize_if_large(
        _aggregate_counts(counts, group_column).select(
            group_column, _smoothed_rate(group_column, prior_rate)
        ),
        "rates",
    )


def _smoothed_rate(group_column: str, prior_rate: Column) -> Column:
    prior_weight = _PRIOR_ORDERS[group_column]
    return (
        (col("delays") + prior_weight * prior_rate) / (col("orders") + prior_weight)
    ).alias(f"{group_column}_rate")


def _combine_rates(global_rate: Column, *rate_columns: str) -> Column:
    """Combine rates as independent effects on the log-odds scale. Null rates have no effect."""
    effects = [
        zeroifnull(logit(col(column)) - logit(global_rate)) for column in rate_columns
    ]
    return logistic(sum(effects, logit(global_rate)))

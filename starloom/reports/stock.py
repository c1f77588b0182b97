"""Stock valuation and days-of-cover reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
    zeroifnull,
)

from starloom.history.as_of import with_list_price
from starloom.history.versions import get_current_versions
from starloom.operators.joins import lookup

# An order amount that implies more units than this is treated as a data entry error.
MAX_UNITS_PER_ORDER = 1_000

# Fixed-point scale factor. Units are summed as integers so the total is independent of row order.
_UNIT_SCALE = 10_000


def compute_stock_valuation(inventory: DataFrame, versions: DataFrame) -> DataFrame:
    """Return stock quantity and value per location and category at current prices.

    Products without a current version are grouped under a null category with a null stock value.
    """
    stock_levels = inventory.groupBy("product_id", "location").agg(
        F.sum("quantity").alias("quantity")
    )
    prices = get_current_versions(versions, ["category_id", "price"])
    return (
        lookup(stock_levels, prices, "product_id", "left", keys_from=inventory)
        .groupBy("location", "category_id")
        .agg(
            count("*").alias("products"),
            F.sum("quantity").alias("quantity"),
            F.sum(col("quantity") * col("price"))
            .cast("decimal(32,2)")
            .alias("stock_value"),
        )
    )


def compute_days_of_cover(
    products: DataFrame,
    versions: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    as_of_date: date,
    lookback_days: int,
) -> DataFrame:
    """Return days of cover for each product ordered in the ``lookback_days`` before ``as_of_date``.

    Orders have no quantity, so units are the order amount divided by the list price as of the order
    date, falling back to the current price if the history has none. Refunds reduce units sold.
    Orders without a positive price or with an implausible amount are counted separately and
    excluded from the sales rate. ``days_of_cover`` is null unless net units sold is positive.
    """
    date_range = as_of_date - timedelta(lookback_days), as_of_date - timedelta(1)
    recent_orders = orders.where(col("order_date").between(*date_range))
    current_prices = products.select("product_id", "product_name", "price")
    priced_orders = with_list_price(recent_orders, versions)
    priced_orders = lookup(
        priced_orders, current_prices, "product_id", "left", keys_from=recent_orders
    )
    price_expr = "coalesce(list_price, price)"
    scaled_units = expr(
        f"IF({price_expr} > 0, total_amount * {_UNIT_SCALE} DIV {price_expr}, NULL)"
    )
    is_plausible = F.abs(scaled_units) <= MAX_UNITS_PER_ORDER * _UNIT_SCALE
    product_sales = priced_orders.groupBy("product_id", "product_name").agg(
        (zeroifnull(F.sum(when(is_plausible, scaled_units))) / _UNIT_SCALE).alias(
            "units_sold"
        ),
        count_if(scaled_units.isNull()).alias("unpriced_orders"),
        count_if(~is_plausible).alias("implausible_orders"),
    )
    on_hand = inventory.groupBy("product_id").agg(F.sum("quantity").alias("on_hand"))
    days_of_cover = greatest("on_hand", lit(0)) * lookback_days / col("units_sold")
    return product_sales.join(on_hand, "product_id", "left").select(
        "product_id",
        "product_name",
        zeroifnull("on_hand").alias("on_hand"),
        "units_sold",
        when(col("units_sold") > 0, days_of_cover).alias("days_of_cover"),
        "unpriced_orders",
        "implausible_orders",
    )

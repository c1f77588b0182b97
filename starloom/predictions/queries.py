"""Prediction queries that run on a folder of extracts, a loaded shop or the warehouse.

Each targets a period or products whose actual outcomes are in the extracts, so it can be evaluated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.history.versions import get_current_versions
from starloom.inputs import read_tables
from starloom.model.channels import MARKETPLACE_ORDERS
from starloom.model.shop import ORDERS, PRODUCTS, SHIPMENTS, SUPPLIERS
from starloom.model.star import PRODUCT_VERSIONS
from starloom.predictions.categories import predict_categories
from starloom.predictions.demand import forecast_weekly_demand
from starloom.predictions.elasticity import estimate_price_elasticities
from starloom.predictions.lateness import predict_late_risk, with_lateness
from starloom.predictions.recommendations import recommend_top_n
from starloom.reports.sales import with_category

MID_YEAR = date(2024, 7, 1)
YEAR_END_SEASON = date(2024, 11, 4)


def predict_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for each shop product that is not yet in the warehouse."""
    products, versions = read_tables(spark, folder, PRODUCTS, PRODUCT_VERSIONS)
    labeled_products = get_current_versions(versions)
    new_products = products.join(labeled_products, "product_id", "left_anti")
    return predict_categories(labeled_products, new_products).selectExpr(
        "product_id", "category_id AS actual_category_id", "predicted_category_id"
    )


def forecast_category_orders(
    spark: SparkSession, folder: str, first_day: date = YEAR_END_SEASON, weeks: int = 8
) -> DataFrame:
    """Return forecast and actual weekly order counts for each category."""
    orders = with_category(*read_tables(spark, folder, ORDERS, PRODUCTS))
    return forecast_weekly_demand(orders, first_day, weeks)


def predict_late_shipments(
    spark: SparkSession, folder: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Score the late shipment risk of each order placed on or after ``cutoff``."""
    orders = with_lateness(*read_tables(spark, folder, ORDERS, SHIPMENTS))
    return predict_late_risk(
        orders, *read_tables(spark, folder, PRODUCTS, SUPPLIERS), cutoff
    )


def recommend_products(
    spark: SparkSession, folder: str, cutoff: date = MID_YEAR, count: int = 10
) -> DataFrame:
    """Recommend products that each customer has not purchased before ``cutoff``."""
    orders, products = read_tables(spark, folder, ORDERS, PRODUCTS)
    return recommend_top_n(
        with_category(orders.where(col("order_date") < cutoff), products), count
    )


def price_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price elasticity per category from shop orders and the product history."""
    return estimate_price_elasticities(
        *read_tables(spark, folder, ORDERS, PRODUCT_VERSIONS)
    )


def marketplace_price_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price elasticity per category on the marketplace, where buyers compare prices."""
    return estimate_price_elasticities(
        *read_tables(spark, folder, MARKETPLACE_ORDERS, PRODUCT_VERSIONS)
    )

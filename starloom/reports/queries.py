"""Report queries that run on a folder of extracts, a loaded shop or the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.inputs import open_source, read_tables
from starloom.model.shop import (
    CATEGORIES,
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    SUPPLIERS,
)
from starloom.model.star import PRODUCT_VERSIONS
from starloom.reports import backlog, baskets, customers, sales, shipping, stock
from starloom.reports.order_details import publish_order_details
from starloom.sources.extracts import SNAPSHOT_TIME
from starloom.sources.store import Store


def star_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Publish denormalised orders with customer, product, category, supplier and date columns."""
    return publish_order_details(
        open_source(spark, folder), Store.fresh(spark, "reports")
    )


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue, orders and buyers by category, year and quarter, with subtotals and total."""
    return sales.compute_revenue_rollup(
        *read_tables(spark, folder, ORDERS, PRODUCTS, CATEGORIES)
    )


def top_products_per_category(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue per category and year."""
    return sales.rank_top_products(*read_tables(spark, folder, ORDERS, PRODUCTS), count)


def weekly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly, previous-week and rolling four-week revenue per category."""
    return sales.compute_weekly_trend(*read_tables(spark, folder, ORDERS, PRODUCTS))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per category, by month and over all time."""
    return sales.estimate_distinct_buyers(*read_tables(spark, folder, ORDERS, PRODUCTS))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order amounts per category and year."""
    return sales.estimate_amount_quantiles(
        *read_tables(spark, folder, ORDERS, PRODUCTS)
    )


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recency, frequency, monetary value and revenue rank."""
    return customers.compute_rfm_summary(
        *read_tables(spark, folder, CUSTOMERS, ORDERS), SNAPSHOT_TIME.date()
    )


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts defined by first order month."""
    return customers.compute_cohort_retention(*read_tables(spark, folder, ORDERS))


def order_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's fulfilment status and days to ship."""
    return shipping.summarise_fulfilment(*read_tables(spark, folder, ORDERS, SHIPMENTS))


def order_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, value and age of unshipped orders per day and category."""
    return backlog.compute_daily_backlog(
        *read_tables(spark, folder, ORDERS, SHIPMENTS, PRODUCTS)
    )


def supplier_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return order-to-shipment lead time statistics per supplier."""
    return shipping.compute_lead_times(
        *read_tables(spark, folder, ORDERS, SHIPMENTS, PRODUCTS, SUPPLIERS)
    )


def inventory_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock value per location and category at the warehouse's current prices."""
    return stock.compute_stock_valuation(
        *read_tables(spark, folder, INVENTORY, PRODUCT_VERSIONS)
    )


def stock_cover(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Return days of stock cover for each recently ordered product at its recent sales rate."""
    tables = read_tables(spark, folder, PRODUCTS, PRODUCT_VERSIONS, INVENTORY, ORDERS)
    return stock.compute_days_of_cover(*tables, SNAPSHOT_TIME.date(), days)


def products_bought_together(
    spark: SparkSession, folder: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs often ordered by the same customer on the same day, with their lift."""
    return baskets.find_frequent_pairs(*read_tables(spark, folder, ORDERS), min_baskets)

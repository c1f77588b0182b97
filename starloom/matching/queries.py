"""Matching jobs that run on a folder of extracts, a loaded shop or the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.inputs import read_tables
from starloom.matching.golden import (
    build_golden_records,
    get_guest_matches,
    resolve_people,
)
from starloom.matching.identity import cluster_customers, cluster_suppliers
from starloom.matching.products import find_near_duplicates, resolve_product_names
from starloom.model.channels import GUEST_CHECKOUTS
from starloom.model.feeds import SALES
from starloom.model.shop import CUSTOMERS, ORDERS, PRODUCTS, SUPPLIERS
from starloom.staging.queries import party_feed_typed


def product_name_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each staged product name to one shop product, showing unknown and ambiguous ones."""
    return resolve_product_names(*read_tables(spark, folder, SALES.as_text, PRODUCTS))


def near_duplicate_products(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of products with near-duplicate names."""
    return find_near_duplicates(*read_tables(spark, folder, PRODUCTS), threshold)


def supplier_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster supplier rows into companies by transitively matching names or contact info."""
    return cluster_suppliers(*read_tables(spark, folder, SUPPLIERS))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer rows into people by email or phone, and aggregate each person's orders."""
    return cluster_customers(*read_tables(spark, folder, CUSTOMERS, ORDERS))


def customer_golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build a golden record per person in feed and shop, tolerating typos and contact changes."""
    (customers,) = read_tables(spark, folder, CUSTOMERS)
    return build_golden_records(
        resolve_people(party_feed_typed(spark, folder), customers)
    )


def guest_checkout_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Group guest checkouts by person and match them to existing customers."""
    customers, guests = read_tables(spark, folder, CUSTOMERS, GUEST_CHECKOUTS)
    return get_guest_matches(
        resolve_people(party_feed_typed(spark, folder), customers, guests)
    )

"""Cluster rows for the same company or person by transitively matching shared attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, posexplode, zeroifnull

from starloom.functions.money import sum_money
from starloom.functions.text import match_key, phone_key
from starloom.operators.components import build_edges_by_value, with_group_id
from starloom.operators.joins import lookup
from starloom.scratch import materialize


def cluster_suppliers(suppliers: DataFrame) -> DataFrame:
    """Cluster suppliers by name or contact info, adding each group's size and country count."""
    match_keys = [match_key("supplier_name"), match_key("contact_info")]
    members = _cluster_by_match_keys(suppliers, "supplier_id", match_keys, "country")
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        count_distinct("country").alias("group_countries"),
    )
    return lookup(members, groups, "group_id").select("supplier_id", *groups.columns)


def cluster_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cluster customers by email or phone, adding each group's size, order count and revenue."""
    members = _cluster_by_match_keys(
        customers, "customer_id", [match_key("email"), phone_key("phone")]
    )
    order_totals = orders.groupBy("customer_id").agg(
        count("*").alias("orders"), F.sum("total_amount").alias("amount")
    )
    groups = (
        members.join(order_totals, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            F.sum(zeroifnull("orders")).alias("group_orders"),
            sum_money(zeroifnull("amount")).alias("group_revenue"),
        )
    )
    return lookup(members, groups, "group_id").select("customer_id", *groups.columns)


def _cluster_by_match_keys(
    df: DataFrame, key: str, match_keys: list[Column], *extra_columns: str
) -> DataFrame:
    """Cluster rows that share any match key. Values of different match keys are never compared."""
    edges = build_edges_by_value(df.select(key, posexplode(array(match_keys))), key)
    return materialize(
        with_group_id(df.select(key, *extra_columns), key, edges), "groups"
    )

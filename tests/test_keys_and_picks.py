"""Test properties SQL cannot express: new key order and which rows share a key or random assignment."""

from collections import Counter
from math import exp, sqrt

import pyarrow.parquet as pq
import pytest

from starloom.plans import feed_queries, top_up_queries
from tests.odd_shop import make_edge_case_tables
from tests.support import values, write_extracts

ORDER_KEY = ("product_name", "order_date", "total_amount")


def distinct(result, *columns):
    return len(set(values(result, *columns)))


def has_same_groups(result, key, *columns):
    return (
        distinct(result, key)
        == distinct(result, *columns)
        == distinct(result, key, *columns)
    )


@pytest.fixture
def repeatable(spark, at_scale, odd_extracts, tmp_path):
    """Return a query runner that asserts results are independent of row order and join strategy."""

    def run_query(query):
        reversed_tables = {
            table: rows[::-1] for table, rows in make_edge_case_tables().items()
        }
        result = query(spark, odd_extracts).toArrow()
        assert values(result) == values(
            query(at_scale, write_extracts(tmp_path, reversed_tables))
        )
        return result

    return run_query


def test_products_share_one_supplier_and_category_ids_match_names(repeatable):
    products = repeatable(feed_queries.load_shop_products)
    assert distinct(products, "supplier_id", "supplier_name") == 1
    assert has_same_groups(products, "category_id", "category_name")


def test_shop_load_assigns_id_and_customer_per_order(repeatable):
    shipments = repeatable(feed_queries.load_shop_orders_and_shipments)
    assert has_same_groups(shipments, "order_id", *ORDER_KEY)
    assert has_same_groups(shipments, "order_id", *ORDER_KEY, "email")
    assert distinct(shipments, "email") > 1


def test_order_facts_share_one_customer_and_product_ids_match_names(repeatable):
    facts = repeatable(feed_queries.load_fact_orders)
    assert distinct(facts, "customer_id", "email") == 1
    assert has_same_groups(facts, "product_id", "product_name")
    assert has_same_groups(facts, "order_date_id", "order_date")


@pytest.mark.parametrize(
    "query, key",
    [
        (top_up_queries.increment_fact_orders, "order_id"),
        (top_up_queries.increment_fact_inventory, "inventory_id"),
    ],
)
def test_surrogate_keys_increase_across_runs(spark, odd_extracts, query, key):
    runs = [run for _, run in values(query(spark, odd_extracts), key, "load_run")]
    assert runs == sorted(runs) and set(runs) == {1, 2}


def test_supplier_assignment_is_uniform_and_deterministic(spark, at_scale, data_dir):
    dataset_dir = data_dir / "sf0.1"
    product_ids = values(
        pq.read_table(dataset_dir / "shop_products.parquet"), "product_id"
    )
    suppliers = pq.read_table(dataset_dir / "shop_suppliers.parquet")
    assignments = values(feed_queries.assign_random_suppliers(spark, str(dataset_dir)))
    supplier_counts = Counter(row[1:] for row in assignments)
    mean = len(product_ids) / len(suppliers)
    assert [row[:1] for row in assignments] == product_ids
    assert set(supplier_counts) <= set(
        values(suppliers, "supplier_id", "supplier_name")
    )
    assert max(supplier_counts.values()) <= mean + 6 * sqrt(mean) + 10
    assert len(supplier_counts) >= 0.95 * (1 - exp(-mean)) * len(suppliers)
    assert (
        values(feed_queries.assign_random_suppliers(at_scale, str(dataset_dir)))
        == assignments
    )

"""Test each query against its reference SQL. Queries without one must handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.queries import QUERIES
from starloom.statements import load_statements
from tests.support import assert_matches_sql

STATEMENTS = load_statements()

# Generated surrogate key columns, which the reference SQL omits.
SURROGATE_KEYS = {
    "load_categories": "category_id",
    "load_suppliers": "supplier_id",
    "load_customers": "customer_id",
    "load_employees": "employee_id",
    "load_dim_date": "date_id",
    "load_shop_products": "product_id",
    "load_inventory": "inventory_id",
    "load_shop_orders_and_shipments": "shipment_id",
    "load_dim_product": "product_scd_id",
    "load_fact_orders": "order_id",
    "load_fact_shipments": "shipment_id",
    "increment_dim_category": "category_id",
    "increment_dim_supplier": "supplier_id",
    "increment_dim_customer": "customer_id",
    "increment_dim_employee": "employee_id",
    "increment_dim_product": "product_scd_id",
    "increment_fact_orders": "order_id",
    "increment_fact_shipments": "shipment_id",
    "increment_fact_inventory": "inventory_id",
    "upsert_dim_customer": "customer_id",
}

# Edge-case data ("odd") runs with broadcast joins disabled and hot keys split, like large tables.
CASES = [
    (name, data)
    for data in ("sample", "odd", "empty")
    for name in QUERIES
    if name in STATEMENTS or data == "empty"
]


@pytest.fixture(scope="module")
def results(request, spark, at_scale, data_dir, odd_extracts, empty_extracts):
    """Yield a future per selected case. Cases run concurrently since none saturates the cores."""
    inputs = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "odd": (at_scale, odd_extracts),
        "empty": (spark, empty_extracts),
    }

    def run_query(name, data):
        session, extracts_dir = inputs[data]
        return QUERIES[name](session, extracts_dir).toArrow(), extracts_dir

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item.name: pool.submit(run_query, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, data", CASES)
def test_query(request, results, name, data):
    result, extracts_dir = results[request.node.name].result()
    if name not in STATEMENTS:
        assert result.num_rows == 0
        return
    assert_matches_sql(result, STATEMENTS[name], extracts_dir)
    assert result.num_rows > 0 or data == "empty"
    if name in SURROGATE_KEYS:
        keys = result[SURROGATE_KEYS[name]].to_pylist()
        assert len({key for key in keys if key > 0}) == len(keys)

"""Test that plans at scale avoid Cartesian products, single-partition stages and unused columns."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starloom.model.star import PRODUCT_UPDATES
from starloom.queries import QUERIES
from starloom.sources.store import Store
from starloom.streaming.batches import read_landing_stream
from starloom.streaming.history import track_product_history
from tests.support import get_query_plan

SERIAL_OR_QUADRATIC = "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython"

# Maximum number of shuffles allowed for each fully lazy query.
SHUFFLE_COUNTS = {
    "sales_feed_typed": 0,
    "sales_amount_mismatch": 0,
    "feed_column_profile": 4,
    "sales_resent_records": 4,
    "product_name_first_match": 3,
    "product_catalog_as_of": 1,
    "reconcile_products": 2,
    "check_stock_against_inventory": 3,
    "revenue_rollup": 7,
    "top_products_per_category": 4,
    "weekly_revenue_trend": 4,
    "approx_distinct_buyers": 4,
    "customer_cohorts": 4,
    "order_fulfilment": 2,
}


@pytest.fixture
def plan(at_scale, odd_extracts, capsys):
    return lambda name: get_query_plan(QUERIES[name](at_scale, odd_extracts), capsys)


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_is_parallel_and_within_shuffle_limit(plan, name):
    plan_text = plan(name)
    assert not re.search(SERIAL_OR_QUADRATIC, plan_text)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))
        <= SHUFFLE_COUNTS[name]
    )


def stream_history(spark, folder):
    updates = read_landing_stream(spark, PRODUCT_UPDATES, f"{folder}/product_updates*")
    track_product_history(updates, Store.fresh(spark, "stream")).awaitTermination()


@pytest.mark.parametrize(
    "job", [QUERIES["warehouse_apply_shop_updates"], stream_history]
)
def test_load_merge_and_stream_writes_are_parallel(
    at_scale, odd_extracts, monkeypatch, capsys, job
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job(at_scale, odd_extracts)
    plans = capsys.readouterr().out
    assert "Exchange" in plans and not re.search(SERIAL_OR_QUADRATIC, plans)


def test_fields_are_parsed_once_and_unused_columns_are_pruned(plan):
    plan_text = plan("sales_amount_mismatch")
    assert plan_text.count("RLIKE") == 6 and "description" not in plan_text


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("top_products_per_category"))


def test_filters_are_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date", plan("stock_cover")
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(current_flag,true", plan("inventory_valuation")
    )

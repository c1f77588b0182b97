"""Test error bounds of approximate reports and exactness of the large-basket optimizations."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest

from starloom.model import shop, star
from starloom.quality.queries import check_table_rules
from starloom.reports.baskets import find_frequent_pairs
from starloom.reports.order_details import ORDER_DETAILS, publish_order_details
from starloom.reports.queries import approx_amount_quantiles, approx_distinct_buyers
from starloom.reports.stock import compute_days_of_cover
from starloom.sources.extracts import Extracts
from starloom.staging.queries import approx_hot_feed_keys
from starloom.statements import load_statements
from tests.support import connect_duckdb, make_df, utc, values

SALES_FROM_CLAUSE = "FROM shop_orders JOIN shop_products USING (product_id)"


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_extracts):
    return str(data_dir / "sf0.1") if request.param == "sample" else odd_extracts


def test_buyer_estimates_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).execute(f"""
        SELECT category_id, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period {SALES_FROM_CLAUSE})
        GROUP BY ALL ORDER BY ALL""")
    estimates = values(approx_distinct_buyers(spark, folder))
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact = connect_duckdb(folder).execute(f"""
        SELECT category_id, year(order_date), list(total_amount ORDER BY total_amount) {SALES_FROM_CLAUSE}
        GROUP BY ALL ORDER BY ALL""")
    estimates = values(approx_amount_quantiles(spark, folder))
    for estimate, (*key, amounts) in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:5] == (*key, len(amounts), amounts[0], amounts[-1])
        tolerance = 0.002 * len(amounts) + 1
        for quantile, amount in zip((0.5, 0.9, 0.99), estimate[5:]):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_all_hot_keys_are_detected_with_counts_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).execute(f"""
        SELECT column_name, left(value, 64), count(*) FROM ({load_statements()["feed_fields"]})
        WHERE column_name IN ('category_name', 'product_name', 'inventory_location')
        GROUP BY ALL""")
    exact_counts = {(column, value): count for column, value, count in exact.fetchall()}
    total = sum(exact_counts.values()) / 3
    estimates = {row[:2]: row[2] for row in values(approx_hot_feed_keys(spark, folder))}
    assert {
        key for key, count in exact_counts.items() if key[1] and count >= total / 100
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            key[1]
            and exact_counts[key] >= total / 200
            and abs(estimate - exact_counts[key]) <= total / 1000
        )


@pytest.mark.parametrize("min_baskets, lookup_cost", [(1, 0), (3, 0), (3, 1000)])
def test_bulk_basket_optimization_preserves_pair_counts(
    spark, monkeypatch, min_baskets, lookup_cost
):
    monkeypatch.setattr("starloom.reports.baskets.BULK_PRODUCTS", 5)
    monkeypatch.setattr("starloom.reports.baskets.LOOKUP_COST", lookup_cost)
    rng = Random(4)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [30, 30, 25, 12, 9, *[3, 1] * 30]
    ]
    orders = [
        (0, n, item, date(2024, 1, 1))
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    actual = find_frequent_pairs(make_df(spark, shop.ORDERS, orders * 2), min_baskets)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert values(actual, "product_a", "product_b", "baskets_both") == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_two_huge_baskets_avoid_quadratic_pair_explosion(spark):
    orders = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, greatest(id, 1))) AS customer_id",
        "id AS product_id",
        "DATE '2024-01-01' AS order_date",
    )
    assert values(find_frequent_pairs(orders, 3).drop("lift")) == [(0, 1, 3, 3, 3)]


def test_publish_order_details_is_idempotent(spark, store, odd_extracts):
    first_result = values(publish_order_details(Extracts(spark, odd_extracts), store))
    publish_order_details(Extracts(spark, odd_extracts), store)
    assert values(store.read(ORDER_DETAILS)) == first_result


def test_table_rules_count_orphans_and_length_violations(spark, odd_extracts):
    expected = connect_duckdb(odd_extracts).execute(f"""
        SELECT table_name[6:], column_name, 'no_parent', count(*), min(row_id)
        FROM ({load_statements()["check_foreign_keys"]}) GROUP BY ALL
        UNION ALL SELECT 'customers', 'address', 'too_long', count(*), min(customer_id)
        FROM shop_customers WHERE length(address) > 64""")
    violations = values(check_table_rules(spark, odd_extracts))
    actual = [row for row in violations if row[2] != "too_long" or row[1] == "address"]
    assert actual == sorted(expected.fetchall())


def test_days_of_cover_uses_price_as_of_order_date_and_includes_all_sold_products(
    spark,
):
    prices = {1: 20, 2: 0, 3: 5}
    products = [
        (key, 1, 1, f"P{key}", None, Decimal(price), 0) for key, price in prices.items()
    ]
    versions = [(1, 1, 1, 1, "P1", None, Decimal(10), None, utc(2024, 12, 15))]
    sales = [
        (1, 1, 40),
        (1, 20, 100),
        (1, 21, 99_999_999),
        (2, 1, 7),
        (3, 1, 5),
        (3, 2, -5),
    ]
    orders = [
        (0, 1, key, date(2024, 12, day), Decimal(amount)) for key, day, amount in sales
    ]
    tables = {
        shop.PRODUCTS: products,
        star.PRODUCT_VERSIONS: versions,
        shop.INVENTORY: [(1, 1, 3, "A")],
        shop.ORDERS: orders,
    }
    actual = compute_days_of_cover(
        *(make_df(spark, *table) for table in tables.items()), date(2025, 1, 1), 90
    )
    assert values(actual) == [
        (1, "P1", 3, 9.0, 30.0, 0, 1),
        (2, "P2", 0, 0.0, None, 1, 0),
        (3, "P3", 0, 0.0, None, 0, 0),
    ]

"""Test holdout accuracy on the sample extracts and check the models for target leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from starloom.model.shop import ORDERS, PRODUCTS, SHIPMENTS
from starloom.model.star import PRODUCT_VERSIONS
from starloom.predictions import queries, recommendations
from starloom.predictions.categories import predict_categories
from starloom.predictions.demand import forecast_weekly_demand
from starloom.predictions.elasticity import estimate_price_elasticities
from starloom.predictions.recommendations import recommend_top_n
from tests.odd_shop import make_edge_case_tables
from tests.support import connect_duckdb, make_df, utc, values, write_extracts

TABLES = make_edge_case_tables()


@pytest.fixture
def score(spark, data_dir):
    """Run a query on the sample data and compute a SQL metric over its ``result`` view."""

    def evaluate(query, metric_sql):
        connection = connect_duckdb(data_dir / "sf0.1")
        connection.register("result", query(spark, str(data_dir / "sf0.1")).toArrow())
        return connection.execute(metric_sql).fetchall()[0][0]

    return evaluate


def test_category_prediction_accuracy_exceeds_threshold(score):
    accuracy_sql = "SELECT avg(CAST(actual_category_id = predicted_category_id AS INTEGER)) FROM result"
    assert score(queries.predict_product_category, accuracy_sql) > 0.5


def test_forecast_beats_eight_week_mean_baseline(score):
    relative_error_sql = """
        SELECT sum(abs(actual_orders - forecast_orders))
            / sum(abs(actual_orders - coalesce(mean, 0)))
        FROM result LEFT JOIN (
            SELECT category_id, count(*) / 8 AS mean
            FROM shop_orders JOIN shop_products USING (product_id)
            WHERE DATE '2024-11-04' - order_date BETWEEN 1 AND 56 GROUP BY ALL
        ) USING (category_id)"""
    assert score(queries.forecast_category_orders, relative_error_sql) < 0.8


def test_late_orders_get_higher_risk_scores(score):
    auc_sql = """
        SELECT sum(delays * lower) / sum(delays) / sum(timely) FROM (
            SELECT count(*) FILTER (late) AS delays, count(*) FILTER (NOT late) AS timely,
                sum(timely) OVER (ORDER BY risk) - timely / 2 AS lower
            FROM result GROUP BY risk)"""
    assert score(queries.predict_late_shipments, auc_sql) > 0.75


def test_recommendations_beat_best_seller_baseline(score):
    relative_hits_sql = """
        WITH sold AS (
            SELECT DISTINCT customer_id, product_id, order_date < DATE '2024-07-01' AS early
            FROM shop_orders SEMI JOIN shop_products USING (product_id)),
        past AS (FROM sold WHERE early),
        chart AS (
            SELECT product_id, count(*) AS n FROM past GROUP BY 1 ORDER BY n DESC, 1 LIMIT 500),
        offers AS (
            SELECT customer_id, product_id, false AS ours
            FROM (SELECT DISTINCT customer_id FROM past) JOIN chart ON true
            ANTI JOIN past USING (customer_id, product_id)
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_id) <= 10
            UNION ALL SELECT customer_id, product_id, true FROM result)
        SELECT count(DISTINCT customer_id) FILTER (ours)
            / count(DISTINCT customer_id) FILTER (NOT ours)
        FROM offers JOIN sold USING (customer_id, product_id) WHERE NOT early"""
    assert score(queries.recommend_products, relative_hits_sql) > 1.5


@pytest.fixture
def unmoved(spark, at_scale, odd_extracts, tmp_path):
    """Assert that the given columns are invariant to target values, row order and join strategy."""

    def assert_invariant(query, overrides, *columns):
        reordered = {table: rows[::-1] for table, rows in (TABLES | overrides).items()}
        baseline = values(query(spark, odd_extracts), *columns)
        assert baseline == values(
            query(at_scale, write_extracts(tmp_path, reordered)), *columns
        )
        return baseline

    return assert_invariant


def test_category_predictions_ignore_actual_shop_category(unmoved):
    overrides = {PRODUCTS: [(key, 404, *rest) for key, _, *rest in TABLES[PRODUCTS]]}
    columns = "product_id", "predicted_category_id"
    actual = unmoved(queries.predict_product_category, overrides, *columns)
    current_versions = [version for version in TABLES[PRODUCT_VERSIONS] if version[-1]]
    assert {row[0] for row in actual} == {p[0] for p in TABLES[PRODUCTS]} - {
        v[1] for v in current_versions
    }
    assert {row[1] for row in actual} <= {version[2] for version in current_versions}


def test_forecasts_ignore_orders_after_cutoff(unmoved):
    overrides = {
        ORDERS: [
            order for order in TABLES[ORDERS] if order[3] < queries.YEAR_END_SEASON
        ]
    }
    columns = "category_id", "week_start", "forecast_orders"
    forecasts = unmoved(queries.forecast_category_orders, overrides, *columns)
    assert (
        forecasts
        and len(forecasts) % 8 == 0
        and all(0 <= row[2] < 1000 for row in forecasts)
    )


def test_risk_scores_ignore_shipments_of_scored_orders(unmoved):
    scored_ids = sorted(
        order[0] for order in TABLES[ORDERS] if order[3] >= queries.MID_YEAR
    )
    overrides = {
        SHIPMENTS: [row for row in TABLES[SHIPMENTS] if row[1] not in scored_ids]
    }
    risk_scores = unmoved(queries.predict_late_shipments, overrides, "order_id", "risk")
    assert [order_id for order_id, risk in risk_scores if 0 <= risk <= 1] == scored_ids


def test_recommendations_ignore_orders_after_cutoff_and_fill_top_n_where_possible(
    unmoved,
):
    training_orders = [order for order in TABLES[ORDERS] if order[3] < queries.MID_YEAR]
    actual = unmoved(queries.recommend_products, {ORDERS: training_orders})
    known_products = {product[0] for product in TABLES[PRODUCTS]}
    purchases_by_customer = defaultdict(set)
    for _, customer, product, _, _ in training_orders:
        if product in known_products:
            purchases_by_customer[customer].add(product)
    assert {row[0] for row in actual} <= set(purchases_by_customer)
    for customer, purchased in purchases_by_customer.items():
        candidates = set.union(*purchases_by_customer.values()) - purchased
        recommended = [row[1:] for row in actual if row[0] == customer]
        assert [rank for rank, _ in recommended] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({product for _, product in recommended} & candidates) == len(
            recommended
        )


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(3)
    histories = {0: list(range(0, 420, 7))}
    for customer in range(1, 400):
        sampled_products = (rng.random(rng.integers(2, 25)) ** 2 * 560).astype(int)
        histories[customer] = list(dict.fromkeys(sampled_products.tolist()))
    rows = [
        (customer, product, product % 14, date(2024, 1, 1) + timedelta(day_offset))
        for customer, products in histories.items()
        for day_offset, product in enumerate(products)
    ]
    buyers = Counter(row[1] for row in rows)
    purchases = Counter(row[2] for row in rows)
    transitions = Counter()
    for products in histories.values():
        for previous, current in zip(products, products[1:]):
            transitions.update(
                [(previous % 14, current % 14), (current % 14, previous % 14)]
            )

    expected = []
    for customer, products in histories.items():
        category_counts = Counter(product % 14 for product in products).items()
        affinity = [
            sum(
                round(n * (transitions[src, dst] / purchases[src]) * 1e9)
                for src, n in category_counts
            )
            / 1e9
            for dst in range(14)
        ]
        candidates = buyers.keys() - set(products)
        scored = sorted(
            (-affinity[p % 14] * (buyers[p] / purchases[p % 14]), p) for p in candidates
        )
        expected += [(customer, rank, p) for rank, (_, p) in enumerate(scored[:10], 1)]
    schema = (
        "customer_id bigint, product_id bigint, category_id bigint, order_date date"
    )
    assert values(recommend_top_n(make_df(spark, schema, rows), 10)) == expected


def test_intermediate_results_avoid_customer_category_cross_product(spark, monkeypatch):
    rng, step_outputs = np.random.default_rng(5), {}
    rows = [
        (customer, product, product % 40, date(2024, 1, 1) + timedelta(day_offset))
        for customer in range(2_000)
        for day_offset, product in enumerate(
            (rng.random(6) ** 3 * 2_000).astype(int).tolist()
        )
    ]
    schema = (
        "customer_id bigint, product_id bigint, category_id bigint, order_date date"
    )
    single_group_result = values(recommend_top_n(make_df(spark, schema, rows), 10))

    def spy_on(name):
        step = getattr(recommendations, name)
        monkeypatch.setattr(
            recommendations,
            name,
            lambda *args: step_outputs.setdefault(name, step(*args)),
        )

    spy_on("blocked_join")
    spy_on("_places_in_reach")
    monkeypatch.setattr(recommendations, "GROUP_PURCHASES", 3_000, raising=False)
    assert (
        values(recommend_top_n(make_df(spark, schema, rows), 10)) == single_group_result
    )
    assert step_outputs["blocked_join"].count() <= len(rows)
    assert step_outputs["_places_in_reach"].count() <= 2 * len(single_group_result)


def test_weakly_predictive_term_still_determines_category(spark):
    schema = "product_id bigint, category_id bigint, product_name string, "
    schema += "product_description string, price decimal(10,2)"
    examples = (
        [(1, "Soft")] * 40
        + [(1, "Hard")] * 60
        + [(2, "Soft")] * 60
        + [(2, "Hard")] * 40
    )
    train_df = make_df(
        spark,
        schema,
        [(key, *row, None, Decimal(1)) for key, row in enumerate(examples)],
    )
    test_df = make_df(spark, schema, [(-1, None, "Soft", None, Decimal(1))])
    assert values(predict_categories(train_df, test_df), "predicted_category_id") == [
        (2,)
    ]


def test_category_with_only_very_old_orders_keeps_its_forecast_share(spark):
    monday = date(2024, 11, 4)
    rows = [(1, monday - timedelta(3)), (2, monday - timedelta(3_000))]
    orders = make_df(spark, "category_id bigint, order_date date", rows)
    (active_forecast,), (inactive_forecast,) = values(
        forecast_weekly_demand(orders, monday, 1), "forecast_orders"
    )
    assert active_forecast == inactive_forecast > 0


def test_marketplace_price_elasticity_is_negative(score):
    pooled_elasticity_sql = "SELECT sum(elasticity / standard_error ** 2) / sum(standard_error ** -2) FROM result"
    assert score(queries.marketplace_price_effect, pooled_elasticity_sql) < -0.5


def test_forecast_with_short_history_equals_weekly_mean(spark):
    monday = date(2024, 11, 4)
    rows = [(1, monday - timedelta(days_ago)) for days_ago in range(1, 22)]
    orders = make_df(spark, "category_id bigint, order_date date", rows * 2)
    assert values(forecast_weekly_demand(orders, monday, 1)) == [(1, monday, 0, 14.0)]


def test_true_elasticities_are_recovered_despite_demand_trend(spark):
    rng = np.random.default_rng(7)
    start = utc(2024, 1, 1)
    true_elasticities = {1: -1.5, 2: 0.0}
    versions, demand = [], []
    for product in range(80):
        category = 1 + product % 2
        change_day = int(rng.integers(30, 70))
        prices = [10, 12 if product % 4 < 2 else 8]
        bounds = [None, start + timedelta(change_day), None]
        for period, price in enumerate(prices):
            attributes = (category, 1, "Ink", None, Decimal(price))
            versions.append(
                (len(versions), product, *attributes, *bounds[period : period + 2])
            )
        for day in range(100):
            rate = (5 + day / 10) * (
                prices[day >= change_day] / 10
            ) ** true_elasticities[category]
            demand.append(
                (product, start.date() + timedelta(day), int(rng.poisson(rate)))
            )
    demand.append((0, date(9999, 12, 30), 1))
    orders = make_df(
        spark, "product_id bigint, order_date date, sold int", demand
    ).withColumn("total_amount", explode(array_repeat(lit(1), col("sold"))))
    estimates = estimate_price_elasticities(
        orders, make_df(spark, PRODUCT_VERSIONS, versions)
    )
    assert values(
        estimates, "category_id", "repriced_products", "elasticity", "response"
    ) == [
        (1, 40, pytest.approx(-1.5, abs=0.15), "falls"),
        (2, 40, pytest.approx(0, abs=0.15), "unclear"),
    ]

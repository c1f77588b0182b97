"""Tests for incremental loads, updates and repairs of a populated warehouse. All rows are synthetic."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starloom.history.shop_changes import apply_shop_updates, get_update_outcomes
from starloom.history.versions import build_product_key_lookup
from starloom.inputs import open_source
from starloom.model import shop, star
from starloom.plans import top_up
from starloom.plans.doubles import get_fact_lineage, deduplicate_facts
from starloom.plans.held_rows import HELD_ROWS
from starloom.quality.gate import checked_run
from starloom.sources.extracts import Extracts
from starloom.sources.store import Store
from tests.support import make_df, get_query_plan, utc, values, write_extracts

NOW = utc(2025, 1, 1)
DAY = date(2024, 5, 6)

SHOP_TABLES = {
    shop.CATEGORIES: [(7, "Paints")],
    shop.SUPPLIERS: [(8, "Ada Ltd")],
    shop.CUSTOMERS: [(1, "Ada", "Sample", "ada@example.org")],
    shop.EMPLOYEES: [],
    shop.PRODUCTS: [
        (1, 7, 8, "Ink", None, Decimal(5), 1),
        (2, 7, 8, "Pen", None, Decimal(9), 1),
    ],
    shop.INVENTORY: [(1, 1, 3, "A")],
    shop.ORDERS: [(10, 1, 1, DAY, Decimal(5))],
    shop.SHIPMENTS: [(1, 10, DAY, "Sent")],
}


@pytest.fixture
def shop_with(spark, tmp_path_factory):
    def make_extracts(overrides):
        return Extracts(
            spark,
            write_extracts(tmp_path_factory.mktemp("shop"), SHOP_TABLES | overrides),
        )

    return make_extracts


def test_month_filter_skips_most_fact_files(at_scale, tmp_path, capsys):
    session = at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = Store(session, str(tmp_path))
    orders = [
        (n, 1, 1, DAY + timedelta(n * 37 % 400), Decimal(1)) for n in range(2_000)
    ]
    with checked_run(store) as run:
        top_up.add_facts(run, star.FACT_ORDERS, make_df(session, shop.ORDERS, orders))
    with store.run() as run:
        run.append(star.DIM_PRODUCT, star.DIM_PRODUCT.empty(session))

    column_index = star.FACT_ORDERS.columns.index("order_date")
    paths = [
        uri.removeprefix("file://") for uri in store.read(star.FACT_ORDERS).inputFiles()
    ]
    min_dates = [
        pq.read_metadata(path).row_group(0).column(column_index).statistics.min
        for path in paths
    ]
    assert (
        len(paths) >= 4
        and sum(min_date < date(2024, 6, 1) for min_date in min_dates) == 1
    )
    may_orders_df = (
        open_source(session, store.location)
        .read(shop.ORDERS)
        .where("order_date < '2024-06'")
    )
    assert "LessThan(order_date,2024-06-01)" in get_query_plan(may_orders_df, capsys)


def test_shop_updates_apply_exactly_once_to_matching_products(spark, store, shop_with):
    def make_update(
        update_id, product_id, price, change_ts=utc(2025, 2, 1), category_id=7
    ):
        return (
            update_id,
            product_id,
            category_id,
            8,
            Decimal(price),
            None,
            change_ts,
            change_ts,
        )

    source = shop_with({})
    top_up.top_up_warehouse(source, store, NOW)
    warehouse_product_id = store.read(star.DIM_PRODUCT).first().product_id
    change_log = [
        make_update(1, 2, 11),
        make_update(1, 2, 11),
        make_update(2, 2, 12, utc(2025, 3, 1)),
        make_update(3, 3, 4),
    ]
    change_log += [
        make_update(4, warehouse_product_id, 1),
        make_update(5, 1, 1, utc(2024, 1, 1)),
    ]
    updates_df = make_df(
        spark, star.PRODUCT_UPDATES, [*change_log, make_update(6, 1, 1, category_id=0)]
    )
    for _ in range(2):
        apply_shop_updates(updates_df, source, store)
    assert store.release().number == 2
    assert values(
        store.read(star.DIM_PRODUCT), "src_product_id", "price", "current_flag"
    ) == [
        (1, 5, True),
        (2, 9, False),
        (2, 11, False),
        (2, 12, True),
    ]

    new_product = (3, 7, 8, "Pad", None, Decimal(3), 1)
    updated_source = shop_with(
        {shop.PRODUCTS: [*SHOP_TABLES[shop.PRODUCTS], new_product]}
    )
    top_up.top_up_warehouse(updated_source, store, NOW)
    apply_shop_updates(updates_df.where("update_id = 3"), updated_source, store)
    assert values(
        get_update_outcomes(store.release()), "update_id", "outcome", "price_then"
    ) == [
        (1, "applied", 11),
        (2, "applied", 12),
        (3, "applied", 4),
        (4, "no_product", None),
        (5, "stale", None),
        (6, "no_category", None),
    ]


def test_reused_product_name_resolves_to_current_product(spark):
    schema = "product_scd_id bigint, product_id bigint, product_name string, current_flag boolean"
    versions = [(1, 1, "Ink", False), (2, 1, "Dye", False), (3, 1, "Pen", True)]
    lookup_df = build_product_key_lookup(
        make_df(spark, schema, [*versions, (4, 2, "Ink", True)]), "product_name"
    )
    assert values(lookup_df) == [("Dye", 1, 2), ("Ink", 2, 4), ("Pen", 1, 3)]


def test_quarantined_rows_are_preserved_and_load_once_corrected(store, shop_with):
    long_name = "n" * 33
    invalid_source = shop_with(
        {shop.CUSTOMERS: [(1, "Ada", long_name, "ada@example.org")]}
    )
    for _ in range(2):
        top_up.top_up_warehouse(invalid_source, store, NOW, check_lengths=True)
    quarantined_rows = values(store.read(HELD_ROWS))
    assert store.release().number == 1 and store.read(star.FACT_ORDERS).isEmpty()
    assert [row[:4] for row in quarantined_rows] == [
        ("shop_customers", 1, "too_long", "last_name"),
        ("shop_orders", 10, "held_parent", "customer_id"),
        ("shop_shipments", 1, "held_parent", "order_id"),
    ]
    assert json.loads(quarantined_rows[0][4])["last_name"] == long_name

    top_up.top_up_warehouse(shop_with({}), store, NOW, check_lengths=True)
    assert (
        store.read(HELD_ROWS).isEmpty() and store.read(star.FACT_SHIPMENTS).count() == 1
    )


def test_removed_duplicates_are_not_reloaded_and_later_shipments_map_to_surviving_order(
    store, shop_with
):
    def load(order_ids, shipments):
        orders = [(key, 1, 1, DAY, Decimal(5)) for key in order_ids]
        source = shop_with({shop.ORDERS: orders, shop.SHIPMENTS: shipments})
        top_up.top_up_warehouse(source, store, NOW)

    def get_lineage():
        return values(
            get_fact_lineage(store.release()).where("table_name <> 'fact_inventory'")
        )

    initial_shipments = [(1, 11, DAY, "Sent"), (2, 10, DAY, "Sent")]
    load([10, 11], initial_shipments)
    surviving_orders = values(store.read(star.FACT_ORDERS).where("src_order_id = 10"))
    for _ in range(2):
        deduplicate_facts(store)
    assert (
        store.release().number == 2
        and values(store.read(star.FACT_ORDERS)) == surviving_orders
    )

    load([9, 10, 11], [*initial_shipments, (3, 11, DAY, "Arrived")])
    assert get_lineage()[-1] == ("fact_shipments", 3, 3, 10)
    deduplicate_facts(store)
    assert get_lineage() == [
        *(("fact_orders", key, 9, None) for key in (9, 10, 11)),
        ("fact_shipments", 1, 1, 9),
        ("fact_shipments", 2, 1, 9),
        ("fact_shipments", 3, 3, 9),
    ]

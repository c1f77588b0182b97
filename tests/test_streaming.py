"""Each streaming load matches its batch equivalent, regardless of arrival order.

Rows arrive in random order, the query is restarted for every micro-batch, and one micro-batch is
replayed after a simulated crash between publishing it and Spark's checkpoint commit.
"""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.history.replay import replay_updates
from starloom.model.feeds import SALES
from starloom.model.shop import ORDERS, PRODUCTS, SHIPMENTS
from starloom.model.star import DIM_CUSTOMER, FACT_ORDERS, PRODUCT_UPDATES
from starloom.sources.store import Store
from starloom.streaming import batches, facts, history, overdue, sales, totals
from tests.feeds import make_sales_record
from tests.odd_shop import make_edge_case_tables
from tests.support import make_arrow_table, make_df, utc, values, write_csv

TABLES = make_edge_case_tables()
NUM_BATCHES = 3


@pytest.fixture
def store(at_scale, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 2)
    return Store(at_scale, str(tmp_path / "store"))


@pytest.fixture
def replay(store, tmp_path, monkeypatch):
    def crash_after_publishing(start_query):
        original_rename = store.files.rename

        def rename_and_crash(*paths):
            original_rename(*paths)
            raise ConnectionError("A made-up crash")

        expect_crash = pytest.raises(StreamingQueryException, match="made-up")
        with monkeypatch.context() as patch, expect_crash:
            patch.setattr(store.files, "rename", rename_and_crash)
            start_query().awaitTermination()

    def run_micro_batches(start_query, *tables):
        path_prefixes = {table: tmp_path / table.name for table in tables}
        streams = [
            batches.read_landing_stream(store.spark, t, f"{path_prefixes[t]}-*")
            for t in tables
        ]
        for batch_id in range(NUM_BATCHES):
            for table in tables:
                rows = Random(0).sample(TABLES[table], len(TABLES[table]))[
                    batch_id::NUM_BATCHES
                ]
                pq.write_table(
                    make_arrow_table(table, rows),
                    f"{path_prefixes[table]}-{batch_id}.parquet",
                )
            if batch_id == 1:
                crash_after_publishing(partial(start_query, *streams))
            start_query(*streams).awaitTermination()

    return run_micro_batches


def test_daily_revenue(store, replay):
    products_df = make_df(store.spark, PRODUCTS, TABLES[PRODUCTS])
    replay(
        lambda orders_df: totals.track_daily_revenue(orders_df, products_df, store),
        ORDERS,
    )
    category_by_product = {row[0]: row[1] for row in TABLES[PRODUCTS]}
    amounts_by_group = defaultdict(list)
    for _, _, product_id, day, amount in TABLES[ORDERS]:
        amounts_by_group[day, category_by_product.get(product_id)].append(amount)
    actual = values(store.read(totals.DAILY_REVENUE))
    assert len(actual) == len(amounts_by_group)
    assert set(actual) == {
        (*key, len(amounts), sum(amounts), max(amounts))
        for key, amounts in amounts_by_group.items()
    }


def test_shipment_status(store, replay):
    replay(partial(totals.track_shipment_status, store=store), SHIPMENTS)
    shipments_by_order = defaultdict(list)
    for shipment_id, order_id, day, status in TABLES[SHIPMENTS]:
        shipments_by_order[order_id].append((shipment_id, status, day))
    expected = sorted(
        (order_id, *max(rows), len(rows))
        for order_id, rows in shipments_by_order.items()
    )
    assert values(store.read(totals.SHIPMENT_STATUS)) == expected


def test_stream_with_trigger_interval_keeps_running(store, tmp_path):
    shipments_df = batches.read_landing_stream(
        store.spark, SHIPMENTS, str(tmp_path / "landed-*")
    )
    query = totals.track_shipment_status(
        shipments_df, store, interval="100 milliseconds"
    )
    try:
        for row in [(2, 1, None, "Sent"), (1, 1, None, "Queued")]:
            pq.write_table(make_arrow_table(SHIPMENTS, [row]), tmp_path / "arriving")
            (tmp_path / "arriving").rename(tmp_path / f"landed-{row[0]}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(totals.SHIPMENT_STATUS)) == [(1, 2, "Sent", None, 2)]


def test_overdue_orders(store, replay):
    replay(partial(overdue.track_overdue_orders, store=store), ORDERS, SHIPMENTS)
    shipped = {(order_id, day) for _, order_id, day, _ in TABLES[SHIPMENTS]}
    expected = sorted(
        (order_id, customer_id, day, day + timedelta(7))
        for order_id, customer_id, _, day, _ in TABLES[ORDERS]
        if not any(
            (order_id, day + timedelta(delay_days)) in shipped
            for delay_days in range(8)
        )
    )
    assert 0 < len(expected) < len(TABLES[ORDERS])
    assert values(store.read(overdue.OVERDUE_ORDERS)) == expected


def test_product_history(spark, store, replay):
    replay(partial(history.track_product_history, store=store), PRODUCT_UPDATES)
    expected_df = replay_updates(
        make_df(spark, PRODUCT_UPDATES, set(TABLES[PRODUCT_UPDATES]))
    )
    actual_df = store.read(history.PRODUCT_HISTORY).drop("last_update")
    assert values(actual_df) == values(expected_df, *actual_df.columns)


@pytest.fixture
def land(store, tmp_path):
    """Provide a helper that writes rows to a new landing file and returns the table's stream."""

    def write_landing_file(table, rows):
        file_index = len(list(tmp_path.glob("landed-*")))
        pq.write_table(
            make_arrow_table(table, rows), tmp_path / f"landed-{file_index}.parquet"
        )
        return batches.read_landing_stream(
            store.spark, table, str(tmp_path / "landed-*")
        )

    return write_landing_file


def test_in_order_updates_do_not_read_log_or_rewrite_closed_versions(store, land):
    def apply_updates(*days):
        rows = [
            (day, 1, 1, 1, Decimal(day), None, *[utc(2025, 1, day)] * 2) for day in days
        ]
        history.track_product_history(
            land(PRODUCT_UPDATES, rows), store
        ).awaitTermination()
        return store.read(history.PRODUCT_HISTORY).select("*", "_metadata.file_path")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "COMPACT_EVERY", 50)
        closed_versions = values(
            apply_updates(1, 2, 3).where("NOT current_flag"), "update_id", "file_path"
        )
        # Corrupt the update log so that any attempt to read it fails the batch.
        for uri in store.read(history.UPDATE_LOG).inputFiles():
            Path(uri.removeprefix("file://")).write_bytes(b"corrupted")
        versions_df = apply_updates(4, 5)
    assert values(versions_df, "update_id", "file_path")[:2] == closed_versions
    assert values(versions_df, "price", "current_flag") == [
        (day, day == 5) for day in range(1, 6)
    ]


@pytest.fixture
def key_maps(store):
    def make_key_maps(customer_ids, product_ids):
        return [
            make_df(
                store.spark,
                f"src_{key} bigint, {key} bigint",
                [(n, n + 100) for n in source_ids],
            )
            for key, source_ids in (
                ("customer_id", customer_ids),
                ("product_id", product_ids),
            )
        ]

    return make_key_maps


def test_redelivered_orders_are_deduplicated(store, land, key_maps):
    def load_orders(order_ids, customer_ids):
        orders_df = land(
            ORDERS, [(n, n, 1, date(2024, 1, 1), Decimal(1)) for n in order_ids]
        )
        facts.load_order_facts(
            orders_df, *key_maps(customer_ids, [1]), store
        ).awaitTermination()

    load_orders([1, 1, 2, 2, 3], customer_ids=[1])
    load_orders([1, 2, 3], customer_ids=[1, 2])
    assert values(store.read(facts.PARKED_ORDERS), "order_id") == [(3,)]
    facts.retry_parked(store, *key_maps([1, 2, 3], [1]))
    assert values(store.read(FACT_ORDERS), "src_order_id") == [(1,), (2,), (3,)]
    assert store.read(facts.PARKED_ORDERS).isEmpty()


def test_batch_with_foreign_key_violation_is_not_published(store, land, key_maps):
    with store.run() as run:
        run.append(DIM_CUSTOMER, DIM_CUSTOMER.empty(store.spark))
    orders_df = land(ORDERS, [(1, 1, 1, date(2024, 1, 1), Decimal(1))])
    with pytest.raises(StreamingQueryException, match="customer_id: no_parent"):
        facts.load_order_facts(orders_df, *key_maps([1], [1]), store).awaitTermination()
    assert store.release().number == 1


def test_orders_are_loaded_or_parked_until_dimension_keys_resolve(
    store, replay, key_maps
):
    def assert_loaded_or_parked(customer_ids, product_ids):
        expected_parked = sorted(
            (*order, "no_product" if order[1] in customer_ids else "no_customer")
            for order in TABLES[ORDERS]
            if order[1] not in customer_ids or order[2] not in product_ids
        )
        assert values(store.read(facts.PARKED_ORDERS)) == expected_parked
        expected_loaded = set(TABLES[ORDERS]) - {
            order[:-1] for order in expected_parked
        }
        fact_rows = values(
            store.read(FACT_ORDERS), "src_order_id", "customer_id", "order_id"
        )
        assert [fact[:2] for fact in fact_rows] == sorted(
            (o[0], o[1] + 100) for o in expected_loaded
        )
        assert len({fact[2] for fact in fact_rows}) == len(fact_rows)

    initial_ids = (range(30), range(20))
    retry_ids = (range(40), range(30))
    replay(
        lambda orders_df: facts.load_order_facts(
            orders_df, *key_maps(*initial_ids), store
        ),
        ORDERS,
    )
    assert_loaded_or_parked(*initial_ids)
    facts.retry_parked(store, *key_maps(*retry_ids))
    assert_loaded_or_parked(*retry_ids)


def test_sales_files_are_ingested_once_and_bad_records_quarantined(store, tmp_path):
    file_batches = [
        {
            "1.csv": [make_sales_record(), make_sales_record(amount="25.0")],
            "2.csv": [make_sales_record(), make_sales_record(day="soon")],
        },
        {
            "3.csv": [
                make_sales_record(shipped="3/1/2024"),
                make_sales_record(day="1/1/0020"),
                ("cut", "off"),
            ]
        },
    ]
    for files in file_batches:
        for file_name, records in files.items():
            write_csv(tmp_path / "landing" / file_name, records)
        sales.ingest_sales_files(str(tmp_path / "landing"), store).awaitTermination()
    orders_df = store.read(sales.FEED_ORDERS)
    assert values(
        orders_df.selectExpr("order_date", "total_amount", "right(first_file, 5)")
    ) == [
        (date(20, 1, 1), Decimal(25), "3.csv"),
        (date(2024, 1, 3), Decimal(25), "1.csv"),
    ]
    rejects_df = store.read(SALES.rejects)
    assert values(
        rejects_df.selectExpr("right(file_name, 5)", "line_no", "problems.reason")
    ) == [
        ("2.csv", 3, ["bad_date"]),
        ("3.csv", 4, ["too_short"]),
    ]

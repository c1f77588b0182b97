"""Tests for load idempotency, recovery after interruptions and incremental deliveries."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from starloom.inputs import open_source
from starloom.model import shop, star
from starloom.model.feeds import PARTIES, SALES
from starloom.plans import chain, top_up
from starloom.plans.inspection import compute_control_totals, join_parent_tables
from starloom.plans.overwrite import upsert_members
from starloom.plans.shop_load import ShopLoad, load_shop_from_csv
from starloom.plans.warehouse_load import load_warehouse
from starloom.reports.queries import top_products_per_category
from starloom.scratch import CHECKPOINT_DIR_CONF
from starloom.sources.extracts import Extracts
from starloom.staging.strict import build_file_report, load_files_strictly
from tests.feeds import read_staged_records, make_party_record, make_sales_record
from tests.support import make_df, utc, values, write_csv, write_extracts

NOW = utc(2025, 1, 1)
DAY = date(2024, 5, 6)


def stop(*_):
    raise KeyboardInterrupt


def get_row_counts(store, tables):
    return dict(
        values(
            compute_control_totals(store.release(), tables), "table_name", "row_count"
        )
    )


def list_staging_tables(spark):
    return set(Path(spark.conf.get(CHECKPOINT_DIR_CONF)).glob("*/*"))


@pytest.fixture
def csv_paths(tmp_path):
    invalid_records = [make_sales_record(day="2/30/2024", price=""), ("x",)]
    sales = [
        make_sales_record(),
        make_sales_record(amount="25.00"),
        make_sales_record(shipped=""),
        *invalid_records,
    ]
    return write_csv(tmp_path / "sales.csv", sales), write_csv(
        tmp_path / "party.csv", [make_party_record()]
    )


def test_interrupted_shop_load_publishes_nothing_and_restart_loads_exactly_once(
    spark, store, csv_paths, monkeypatch
):
    staging_tables_before = list_staging_tables(spark)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ShopLoad, "add_shipments", stop)
        load_shop_from_csv(spark, *csv_paths, store.location)
    assert store.release().table_names == []
    for _ in range(2):
        load_shop_from_csv(spark, *csv_paths, store.location)
    assert store.release().number == 1
    assert get_row_counts(store, shop.TABLES) == {
        table.name: 1 for table in shop.TABLES
    } | {"shipments": 2}
    assert values(
        store.read(SALES.rejects).selectExpr("line_no", "inline(problems)")
    ) == [
        (5, "order_date", "2/30/2024", "bad_date"),
        (5, "product_price", None, "missing"),
        (6, "*", "x", "too_short"),
    ]
    assert list_staging_tables(spark) == staging_tables_before


def test_restart_between_loads_skips_completed_shop_load(
    spark, csv_paths, tmp_path, monkeypatch
):
    load_args = (spark, *csv_paths, str(tmp_path / "shop"), str(tmp_path / "star"), NOW)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(chain, "top_up_warehouse", stop)
        chain.load_feeds_to_star(*load_args)
    monkeypatch.setattr(
        ShopLoad, "add_all", lambda _: pytest.fail("The shop was loaded again")
    )
    warehouse = chain.load_feeds_to_star(*load_args)
    single_row_counts = {table.name: 1 for table in star.TABLES}
    assert get_row_counts(warehouse, star.TABLES) == single_row_counts | {"dim_date": 2}
    for location in load_args[3:5]:
        report_df = top_products_per_category(spark, location)
        assert values(report_df, "year", "product_name", "revenue") == [
            (2024, "Ink", 25)
        ]


def test_later_delivery_adds_only_new_rows(spark, store):
    def load(*sales):
        parties_df = read_staged_records(
            spark, PARTIES, first=[make_party_record(), make_party_record("Bo")]
        )
        load_warehouse(
            read_staged_records(spark, SALES, first=list(sales)),
            parties_df,
            NOW,
            store.location,
        )
        return values(store.read(star.FACT_ORDERS))

    initial_facts = load(make_sales_record(), make_sales_record(price="?"))
    updated_facts = load(
        make_sales_record(),
        make_sales_record(price="?"),
        make_sales_record(shipped="1/9/2024", price="13"),
        make_sales_record("Easel"),
    )
    assert updated_facts[:1] == initial_facts and len(updated_facts) == 2
    assert get_row_counts(
        store, [star.FACT_SHIPMENTS, star.DIM_PRODUCT, SALES.rejects]
    ) == {
        "fact_shipments": 3,
        "dim_product": 3,
        "sales_rejects": 1,
    }
    validity_periods = values(
        store.read(star.DIM_PRODUCT), "start_date", "end_date", "current_flag"
    )
    assert set(validity_periods) == {(NOW, star.OPEN_END_TIMESTAMP, True)}


def test_loaded_files_are_not_reread(spark, store, tmp_path):
    loaded_file = Path(write_csv(tmp_path / "sales" / "1.csv", [make_sales_record()]))
    paths = str(tmp_path / "sales"), write_csv(
        tmp_path / "party.csv", [make_party_record()]
    )
    load_shop_from_csv(spark, *paths, store.location)
    # Corrupt the file but preserve its size and mtime, so that rereading it would fail the load.
    original_stat = loaded_file.stat()
    loaded_file.write_bytes(b'"'.ljust(original_stat.st_size))
    os.utime(loaded_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_csv(tmp_path / "sales" / "2.csv", [make_sales_record("Easel")])
    load_shop_from_csv(spark, *paths, store.location)
    assert values(store.read(shop.PRODUCTS), "product_name") == [("Easel",), ("Ink",)]


def test_products_and_facts_are_not_loaded_without_valid_parties(spark, store):
    parties_df = read_staged_records(spark, PARTIES, blank=[make_party_record(" ")])
    load_warehouse(
        read_staged_records(spark, SALES, one=[make_sales_record()]),
        parties_df,
        NOW,
        store.location,
    )
    nonzero_counts = {
        name: count
        for name, count in get_row_counts(store, star.TABLES).items()
        if count
    }
    assert nonzero_counts == {"dim_category": 1, "dim_date": 2}
    assert all(store.release().holds(table) for table in star.TABLES)

    parties_df = read_staged_records(spark, PARTIES, sound=[make_party_record()])
    load_warehouse(
        read_staged_records(spark, SALES, one=[make_sales_record()]),
        parties_df,
        NOW,
        store.location,
    )
    assert store.read(star.FACT_ORDERS).count() == 1


def test_date_dimension_from_order_dates_excludes_shipments_on_other_days(spark, store):
    sales_df = read_staged_records(
        spark, SALES, one=[make_sales_record(), make_sales_record(shipped="1/3/2024")]
    )
    parties_df = read_staged_records(spark, PARTIES, one=[make_party_record()])
    load_warehouse(
        sales_df, parties_df, NOW, store.location, calendar_from=["order_date"]
    )
    assert (
        store.read(star.DIM_DATE).count()
        == store.read(star.FACT_SHIPMENTS).count()
        == 1
    )


def test_strict_load_accepts_corrected_file_and_loads_each_file_once(spark, store):
    def load(price):
        records_df = read_staged_records(
            spark,
            SALES,
            good=[make_sales_record(), make_sales_record()],
            doubtful=[make_sales_record(), make_sales_record(price=price)],
        )
        load_files_strictly(store, records_df, SALES)
        return values(build_file_report(store.release(), SALES))

    assert load("?") == [("doubtful", 2, 1, 3, False, 0), ("good", 2, 0, None, True, 2)]
    assert load("1") == [
        ("doubtful", 2, 0, None, True, 2),
        ("good", 2, 0, None, True, 2),
    ]


def make_shop_extracts(spark, directory, price, customers):
    tables = {
        shop.CATEGORIES: [(7, "Paints")],
        shop.SUPPLIERS: [(8, "A name longer than the feeds allow, " * 2)],
        shop.CUSTOMERS: [
            (key, "Ada", "Sample", "ada@example.org") for key in customers
        ],
        shop.EMPLOYEES: [
            (1, "Bo", "Test", "Clerk", None),
            (2, "Bo", "Test", "Clerk", None),
        ],
        shop.PRODUCTS: [(9, 7, 8, "Ink", None, Decimal(price), 1)],
        shop.INVENTORY: [(1, 9, 3, "A"), (2, 404, 3, "A")],
        shop.ORDERS: [(1, 1, 9, DAY, Decimal(5)), (2, 2, 9, DAY, Decimal(6))],
        shop.SHIPMENTS: [
            (1, 1, DAY, "Sent"),
            (2, 2, DAY, "Sent"),
            (3, 1, None, "Queued"),
        ],
    }
    return Extracts(spark, write_extracts(directory, tables))


def test_incremental_load_defers_orphans_and_preserves_existing_facts(
    spark, store, tmp_path, monkeypatch
):
    initial_source = make_shop_extracts(
        spark, tmp_path / "early", price=5, customers=[1]
    )
    top_up.top_up_warehouse(initial_source, store, NOW)
    initial_facts = values(store.read(star.FACT_ORDERS))

    updated_source = make_shop_extracts(
        spark, tmp_path / "later", price=6, customers=[1, 2]
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(top_up, "add_dates", stop)
        top_up.top_up_warehouse(updated_source, store, NOW)
    assert store.release().number == 1
    for _ in range(2):
        top_up.top_up_warehouse(
            updated_source, store, utc(2025, 2, 1), track_changes=True
        )

    assert store.release().number == 2
    assert values(store.read(star.FACT_ORDERS))[:1] == initial_facts
    two_row_counts = dict.fromkeys(
        ["dim_product", "dim_employee", "fact_orders", "fact_shipments"], 2
    )
    assert (
        get_row_counts(store, star.TABLES)
        == {table.name: 1 for table in star.TABLES} | two_row_counts
    )
    parent_columns = {star.DIM_PRODUCT: ["price", "current_flag"]}
    enriched_df = join_parent_tables(
        store, store.read(star.FACT_ORDERS), parent_columns
    )
    assert values(enriched_df, "src_order_id", "load_run", "price", "current_flag") == [
        (1, 1, 5, False),
        (2, 2, 6, True),
    ]
    shop_view = open_source(spark, store.location)
    assert values(shop_view.read(shop.PRODUCTS), "price", "stock_quantity") == [(6, 3)]
    assert values(shop_view.read(shop.SHIPMENTS), "shipment_date") == [(DAY,), (DAY,)]


def test_add_members_can_deduplicate_by_key_keeping_first_row(spark, store):
    contacts = ["x", "x", None, None]
    employees = [
        (key, "Bo", "Test", "Clerk", contact) for key, contact in enumerate(contacts)
    ]
    with store.run() as run:
        inserted_df = top_up.add_members(
            run,
            star.DIM_EMPLOYEE,
            make_df(spark, shop.EMPLOYEES, employees),
            one_per_key=True,
        )
    assert values(inserted_df, "src_employee_id") == [(0,), (2,), (3,)]


def test_upsert_preserves_ids_and_is_idempotent(spark, store):
    def upsert(*rows):
        upsert_members(store, star.DIM_CUSTOMER, make_df(spark, shop.CUSTOMERS, rows))
        return values(store.read(star.DIM_CUSTOMER), "customer_id", "email", "phone")

    ((customer_id, _, _),) = upsert((1, "Ada", "Sample", "a", "555"))
    changes = (1, "Ada", "Sample", "a", None), (2, "Bo", "Test", "b", "7")
    merged = upsert(*changes)
    assert merged[0] == (customer_id, "a", None) and merged[1][1:] == ("b", "7")
    assert upsert(*changes) == merged

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

from starloom.cli import main
from starloom.model import shop, star
from starloom.queries import QUERIES
from starloom.sources.store import Store
from starloom.streaming.facts import PARKED_ORDERS
from tests.feeds import make_party_record, make_sales_record
from tests.support import utc, values, write_csv, write_extracts


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and "None" not in descriptions.values()


def test_load_reprice_stream_and_query(spark, tmp_path, capsys):
    sales_path = write_csv(tmp_path / "sales.csv", [make_sales_record()])
    parties_path = write_csv(tmp_path / "parties.csv", [make_party_record()])
    shop_path, star_path, output_path = (
        str(tmp_path / name) for name in ("shop", "star", "output")
    )
    main(
        [
            "load-all",
            sales_path,
            parties_path,
            shop_path,
            star_path,
            "--at",
            "2025-01-01",
        ]
    )
    assert "fact_shipments" in capsys.readouterr().out

    main(["reprice", star_path, "Ink", "14.00", "--at", "2025-02-01T01:00+01:00"])
    main(
        [
            "sql",
            star_path,
            "SELECT price, start_date FROM dim_product",
            "--output",
            output_path,
        ]
    )
    assert values(pq.read_table(output_path)) == [
        (12.5, utc(2025, 1, 1)),
        (14, utc(2025, 2, 1)),
    ]

    (existing_order,) = values(Store(spark, shop_path).read(shop.ORDERS))
    new_order = (
        -1,
        existing_order[1],
        existing_order[2],
        date(2025, 3, 1),
        Decimal(14),
    )
    incoming_orders = [existing_order, new_order, (-2, 0, *new_order[2:])]
    landing_path = write_extracts(tmp_path / "landing", {shop.ORDERS: incoming_orders})
    main(["stream-facts", landing_path, shop_path, star_path])
    assert values(Store(spark, star_path).read(star.FACT_ORDERS), "total_amount") == [
        (14,),
        (25,),
    ]
    assert values(Store(spark, star_path).read(PARKED_ORDERS), "reason") == [
        ("no_customer",)
    ]

    main(["run", "customer_value", star_path])
    assert "39.00" in capsys.readouterr().out


def test_remaining_commands_populate_their_tables(spark, odd_extracts, tmp_path):
    sales_path = write_csv(
        tmp_path / "sales" / "1.csv", [make_sales_record()]
    ).removesuffix("1.csv")
    parties_path = write_csv(tmp_path / "parties.csv", [make_party_record()])
    orders_glob, shipments_glob, updates_glob = (
        f"{odd_extracts}/{name}*"
        for name in ("shop_orders", "shop_shipments", "product_updates")
    )
    store = Store(spark, str(tmp_path / "store"))
    commands = {
        "fact_orders": [
            "load-warehouse",
            "--at",
            "2025-01-01",
            sales_path,
            parties_path,
        ],
        "sales_records": ["load-strictly", sales_path],
        "feed_orders": ["stream-sales", sales_path],
        "product_history": ["stream-history", updates_glob],
        "daily_revenue": ["stream-revenue", orders_glob, odd_extracts],
        "overdue_orders": ["stream-overdue", orders_glob, shipments_glob],
        "shipment_status": ["stream-status", shipments_glob],
        "dim_customer": ["refresh-customers", odd_extracts],
        "fact_inventory": ["top-up", "--at", "2025-01-01", odd_extracts],
        "dim_product": ["compact"],
    }
    for release_number, (table, command) in enumerate(commands.items(), 1):
        main([*command, store.location])
        assert (
            store.release().number == release_number
            and not store.release().read_named(table).isEmpty()
        )
    main(["extract", odd_extracts, store.location, "2024-01-01", "2024-12-31"])
    main(["apply-updates", updates_glob, odd_extracts, store.location])
    main(["remove-doubles", store.location])
    main(["publish", store.location, "published"])
    assert (
        spark.table("published.fact_orders").count()
        == store.read(star.FACT_ORDERS).count()
    )
    for table in (
        "order_extract",
        "applied_updates",
        "unapplied_updates",
        "merged_facts",
    ):
        assert not store.release().read_named(table).isEmpty()


def test_strict_load_reports_every_rejected_file(spark, tmp_path, capsys):
    for index in range(25):
        write_csv(tmp_path / "sales" / f"{index}.csv", [make_sales_record(price="?")])
    main(["load-strictly", str(tmp_path / "sales"), str(tmp_path / "store")])
    assert capsys.readouterr().out.count(".csv\t1\t1\t2\tFalse") == 25

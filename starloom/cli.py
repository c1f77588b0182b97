"""Load, version, validate and report on a retail data warehouse.

SOURCE is a folder of extracts, a loaded shop, or a JDBC URL. Database credentials are read from
STARLOOM_DB_USER and STARLOOM_DB_PASSWORD, so they never appear on the command line.
"""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starloom.history import merging
from starloom.history.shop_changes import UNAPPLIED_UPDATES, apply_shop_updates
from starloom.inputs import open_source
from starloom.model import shop, star
from starloom.model.feeds import FEEDS, SALES
from starloom.model.table import Table
from starloom.plans.chain import load_feeds_to_star
from starloom.plans.doubles import deduplicate_facts
from starloom.plans.feed_load import DEFAULT_SEED
from starloom.plans.held_rows import HELD_ROWS
from starloom.plans.inspection import compute_control_totals
from starloom.plans.key_maps import build_key_map
from starloom.plans.order_extract import ORDER_EXTRACT, extract_orders
from starloom.plans.overwrite import upsert_members
from starloom.plans.shop_load import load_shop_from_csv
from starloom.plans.top_up import top_up_warehouse
from starloom.plans.warehouse_load import load_warehouse_from_csv
from starloom.queries import QUERIES
from starloom.scratch import materialize, scratch_scope
from starloom.session import build_session
from starloom.sources.catalog import register_temp_views, publish_views
from starloom.sources.csv import Delivery
from starloom.sources.database import Database
from starloom.sources.extracts import Source
from starloom.sources.store import Store
from starloom.staging.strict import build_file_report, load_files_strictly
from starloom.streaming import facts, history, overdue, sales, totals
from starloom.streaming.batches import read_landing_stream

Command = Callable[[SparkSession, Namespace], None]


def _moment(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_ARGUMENTS = {
    "sales": {"help": "sales CSV file, folder or glob pattern"},
    "parties": {"help": "party CSV file, folder or glob pattern"},
    "shop": {"help": "location of the shop tables"},
    "warehouse": {"help": "location of the star schema"},
    "store": {"help": "location of the stored tables"},
    "source": {"help": "folder of extracts, loaded shop or JDBC URL"},
    "location": {"help": "folder of extracts, loaded shop or warehouse"},
    "orders": {"help": "folder in which Parquet files of orders land"},
    "shipments": {"help": "folder in which Parquet files of shipments land"},
    "updates": {"help": "Parquet files of the product change log"},
    "name": {"help": "product name"},
    "price": {"type": Decimal},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "query": {"choices": QUERIES, "metavar": "query", "help": "see 'starloom list'"},
    "schema": {"help": "catalog schema, created if it is missing"},
    "statement": {"help": "Spark SQL over the store's tables"},
    "--at": {
        "type": _moment,
        "default": "now",
        "help": "load time, ISO 8601, UTC unless stated",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "for random suppliers and customers",
    },
    "--track-changes": {
        "action": "store_true",
        "help": "also version products that changed",
    },
    "--check-lengths": {
        "action": "store_true",
        "help": "hold back and list rows that don't fit",
    },
    "--latest-only": {
        "action": "store_true",
        "help": "merge only each product's last update",
    },
    "--every": {
        "help": "keep running, as in '5 minutes'; otherwise stop when caught up"
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = arguments
        return command

    return register


@_register_command("sales", "parties", "shop", "--seed")
def load_shop(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV feeds into the eight shop tables."""
    store = load_shop_from_csv(spark, args.sales, args.parties, args.shop, args.seed)
    _show_control_totals(store, shop.TABLES)


@_register_command("sales", "parties", "warehouse", "--at", "--seed")
def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV feeds directly into the star schema."""
    feed_paths = args.sales, args.parties
    store = load_warehouse_from_csv(
        spark, *feed_paths, args.at, args.warehouse, args.seed
    )
    _show_control_totals(store, star.TABLES)


@_register_command("sales", "parties", "shop", "warehouse", "--at", "--seed")
def load_all(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV feeds into the shop tables, then load those into the star schema."""
    paths = args.sales, args.parties, args.shop, args.warehouse
    _show_control_totals(
        load_feeds_to_star(spark, *paths, args.at, args.seed), star.TABLES
    )


@_register_command("sales", "store")
def load_strictly(spark: SparkSession, args: Namespace) -> None:
    """Load typed sales records, rejecting any file that contains an invalid record."""
    store = Store(spark, args.store)
    records = materialize(Delivery.at(spark, args.sales).read(SALES.columns), "csv")
    load_files_strictly(store, records, SALES)
    report = build_file_report(store.release(), SALES).orderBy("loaded", "file_name")
    print(*report.columns, sep="\t")
    for row in report.toLocalIterator():
        print(*row, sep="\t")


@_register_command("source", "warehouse", "--at", "--track-changes", "--check-lengths")
def top_up(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the shop rows that are missing from the warehouse."""
    source = _resolve_source(spark, args.source)
    store = Store(spark, args.warehouse)
    top_up_warehouse(
        source,
        store,
        args.at,
        track_changes=args.track_changes,
        check_lengths=args.check_lengths,
    )
    _show_control_totals(store, star.TABLES)


@_register_command("warehouse")
def remove_doubles(spark: SparkSession, args: Namespace) -> None:
    """Permanently remove duplicate facts caused by duplicate entries in the shop."""
    store = Store(spark, args.warehouse)
    deduplicate_facts(store)
    _show_control_totals(store, [*star.TABLES, star.MERGED_FACTS])


@_register_command("source", "warehouse")
def refresh_customers(spark: SparkSession, args: Namespace) -> None:
    """Upsert customers into the warehouse by email, overwriting changed attributes."""
    store = Store(spark, args.warehouse)
    upsert_members(
        store,
        star.DIM_CUSTOMER,
        _resolve_source(spark, args.source).read(shop.CUSTOMERS),
    )
    _show_control_totals(store, [star.DIM_CUSTOMER])


@_register_command("updates", "source", "warehouse")
def apply_updates(spark: SparkSession, args: Namespace) -> None:
    """Apply the shop's change log to the product dimension and count unapplied updates."""
    store = Store(spark, args.warehouse)
    updates = spark.read.schema(star.PRODUCT_UPDATES.schema).parquet(args.updates)
    apply_shop_updates(updates, _resolve_source(spark, args.source), store)
    _show_control_totals(store, [star.DIM_PRODUCT, merging.APPLIED_UPDATES])
    store.read(UNAPPLIED_UPDATES).groupBy("reason").count().orderBy("reason").show()


@_register_command("updates", "warehouse", "--latest-only")
def merge_own_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge a change log that is keyed by warehouse ids."""
    store = Store(spark, args.warehouse)
    merge = merging.merge_latest if args.latest_only else merging.apply_updates
    merge(store, spark.read.schema(star.PRODUCT_UPDATES.schema).parquet(args.updates))
    _show_control_totals(store, [star.DIM_PRODUCT])


@_register_command("warehouse", "name", "price", "--at")
def reprice(spark: SparkSession, args: Namespace) -> None:
    """Update a product's price, keeping the old price as history."""
    store = Store(spark, args.warehouse)
    merging.update_price_by_name(store, args.name, args.price, args.at)
    _show_control_totals(store, [star.DIM_PRODUCT])


@_register_command("source", "store", "first_day", "last_day")
def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the shop's orders for a date range, including customer emails."""
    store = Store(spark, args.store)
    extract_orders(
        _resolve_source(spark, args.source), store, args.first_day, args.last_day
    )
    _show_control_totals(store, [ORDER_EXTRACT])


@_register_command("sales", "store", "--every")
def stream_sales(spark: SparkSession, args: Namespace) -> None:
    """Ingest sales CSV files as they land."""
    sales.ingest_sales_files(
        args.sales, Store(spark, args.store), args.every
    ).awaitTermination()


@_register_command("updates", "store", "--every")
def stream_history(spark: SparkSession, args: Namespace) -> None:
    """Stream the change log into a versioned product table."""
    updates = read_landing_stream(spark, star.PRODUCT_UPDATES, args.updates)
    history.track_product_history(
        updates, Store(spark, args.store), args.every
    ).awaitTermination()


@_register_command("orders", "source", "warehouse", "--every")
def stream_facts(spark: SparkSession, args: Namespace) -> None:
    """Retry deferred orders, then stream incoming orders into the fact table."""
    source = _resolve_source(spark, args.source)
    store = Store(spark, args.warehouse)
    customer_keys = build_key_map(
        store.release(), star.DIM_CUSTOMER, source.read(shop.CUSTOMERS)
    )
    product_keys = build_key_map(
        store.release(), star.DIM_PRODUCT, source.read(shop.PRODUCTS)
    )
    facts.retry_parked(store, customer_keys, product_keys)
    orders = read_landing_stream(spark, shop.ORDERS, args.orders)
    query = facts.load_order_facts(
        orders, customer_keys, product_keys, store, args.every
    )
    query.awaitTermination()


@_register_command("orders", "source", "store", "--every")
def stream_revenue(spark: SparkSession, args: Namespace) -> None:
    """Maintain revenue totals by day and category."""
    orders = read_landing_stream(spark, shop.ORDERS, args.orders)
    store = Store(spark, args.store)
    products = _resolve_source(spark, args.source).read(shop.PRODUCTS)
    totals.track_daily_revenue(orders, products, store, args.every).awaitTermination()


@_register_command("orders", "shipments", "store", "--every")
def stream_overdue(spark: SparkSession, args: Namespace) -> None:
    """Track orders that are not shipped within seven days."""
    orders = read_landing_stream(spark, shop.ORDERS, args.orders)
    store = Store(spark, args.store)
    shipments = read_landing_stream(spark, shop.SHIPMENTS, args.shipments)
    overdue.track_overdue_orders(
        orders, shipments, store, args.every
    ).awaitTermination()


@_register_command("shipments", "store", "--every")
def stream_status(spark: SparkSession, args: Namespace) -> None:
    """Track the latest shipment status of each order."""
    shipments = read_landing_stream(spark, shop.SHIPMENTS, args.shipments)
    totals.track_shipment_status(
        shipments, Store(spark, args.store), args.every
    ).awaitTermination()


@_register_command("query", "location", "--output")
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a reporting, validation, matching or prediction query."""
    _write_or_show(QUERIES[args.query](spark, args.location), args.output)


@_register_command("store", "statement", "--output")
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the latest release of a store."""
    register_temp_views(Store(spark, args.store).release())
    _write_or_show(spark.sql(args.statement), args.output)


@_register_command("store", "schema")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the latest release of a store as catalog views."""
    publish_views(Store(spark, args.store).release(), args.schema)


@_register_command("store")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by incremental loads in a shop or warehouse."""
    with Store(spark, args.store).run() as compaction_run:
        for table in filter(compaction_run.holds, (*shop.TABLES, *star.TABLES)):
            compaction_run.compact(table)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    spark = build_session()
    with scratch_scope(spark):
        args.command(spark, args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    list_parser = subparsers.add_parser(
        "list", help="List the queries that 'run' takes."
    )
    list_parser.set_defaults(command=None)
    return parser


def _resolve_source(spark: SparkSession, location: str) -> Source:
    if not location.startswith("jdbc:"):
        return open_source(spark, location)
    credentials = {
        name: os.environ.get(f"STARLOOM_DB_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(
        spark, location, {name: value for name, value in credentials.items() if value}
    )


def _show_control_totals(store: Store, tables: Sequence[Table]) -> None:
    release = store.release()
    quarantine_tables = filter(
        release.holds, [*(feed.rejects for feed in FEEDS), HELD_ROWS]
    )
    print(f"Release {release.number} of {store.location}")
    compute_control_totals(release, [*tables, *quarantine_tables]).orderBy(
        "table_name"
    ).show(truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()

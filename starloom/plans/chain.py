"""End-to-end pipeline: CSV feeds to shop tables to star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from starloom.plans.feed_load import DEFAULT_SEED
from starloom.plans.shop_load import load_shop_from_csv
from starloom.plans.top_up import top_up_warehouse
from starloom.sources.store import Store


def load_feeds_to_star(
    spark: SparkSession,
    sales_path: str,
    party_path: str,
    shop_location: str,
    warehouse_location: str,
    load_time: datetime,
    seed: int = DEFAULT_SEED,
) -> Store:
    """Load the feeds into the shop, then the shop into the warehouse, and return the warehouse.

    Each load commits independently. If the job stops between the two, the shop has already recorded
    the files as loaded, so a restart skips ahead to the warehouse load.
    """
    shop = load_shop_from_csv(spark, sales_path, party_path, shop_location, seed)
    warehouse = Store(spark, warehouse_location)
    top_up_warehouse(shop.release(), warehouse, load_time)
    return warehouse

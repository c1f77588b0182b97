"""Give reports, checks and models one read interface to extracts, a loaded shop or the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.history.versions import get_current_versions
from starloom.model import shop, star
from starloom.model.table import Table
from starloom.sources.extracts import Extracts, Source
from starloom.sources.store import Release, Store

_EQUIVALENT_TABLES = {**star.SOURCE_TO_TARGET, star.PRODUCT_VERSIONS: star.DIM_PRODUCT}


class StarToShopAdapter:
    """Expose a warehouse release in the shop schema, using warehouse keys as ids."""

    def __init__(self, release: Release) -> None:
        self.release = release

    def read(self, table: Table) -> DataFrame:
        return table.conform(self._rows(table))

    def _rows(self, table: Table) -> DataFrame:
        release = self.release
        if table == shop.PRODUCTS:
            stock_quantity = F.sum("quantity").alias("stock_quantity")
            stock = (
                release.read(star.FACT_INVENTORY)
                .groupBy("product_id")
                .agg(stock_quantity)
            )
            products = get_current_versions(release.read(star.DIM_PRODUCT))
            return products.join(stock, "product_id", "left").fillna(
                {"stock_quantity": 0}
            )
        return release.read(_EQUIVALENT_TABLES.get(table, table))


def open_source(spark: SparkSession, location: str) -> Source:
    """Detect and open the source at ``location``. A store is pinned to its latest release."""
    release = Store(spark, location).release()
    if release.number == 0:
        return Extracts(spark, location)
    return StarToShopAdapter(release) if release.holds(star.DIM_PRODUCT) else release


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    source = open_source(spark, location)
    return [source.read(table) for table in tables]

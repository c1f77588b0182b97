"""Data quality queries that run on a folder of extracts, a loaded shop or the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.concurrency import parallel_map
from starloom.inputs import open_source, read_tables
from starloom.model import shop, star
from starloom.model.table import Table
from starloom.operators.frames import union_all
from starloom.quality import shop_checks
from starloom.quality.constraints import summarise_violations, find_violations
from starloom.sources.extracts import Extracts


def check_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicates in the shop's natural keys (names, emails, contacts), which loads join on."""
    source = open_source(spark, folder)
    tables = [table for table in shop.TABLES if table.natural_key]
    return _run_check_per_table(
        spark,
        tables,
        lambda table: shop_checks.find_duplicate_natural_keys(
            table, source.read(table)
        ),
    )


def check_fact_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders, shipments and inventory rows duplicated under different IDs."""
    source = open_source(spark, folder)
    tables = [shop.ORDERS, shop.SHIPMENTS, shop.INVENTORY]
    return _run_check_per_table(
        spark,
        tables,
        lambda table: shop_checks.find_duplicate_rows(table, source.read(table)),
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find shop rows whose foreign keys have no matching parent row."""
    source = open_source(spark, folder)
    tables = [table for table in shop.TABLES if table.foreign_keys]
    return _run_check_per_table(
        spark,
        tables,
        lambda table: shop_checks.find_foreign_key_violations(source, table),
    )


def check_table_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count primary key, not-null, length and foreign key violations in the shop tables."""
    source = open_source(spark, folder)
    dfs = {table.name: source.read(table) for table in shop.TABLES}
    violation_dfs = parallel_map(
        spark, lambda table: find_violations(table, dfs[table.name], dfs), shop.TABLES
    )
    return summarise_violations(union_all(violation_dfs))


def check_stock_against_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Find products whose stock quantity differs from their total inventory quantity."""
    products, inventory = read_tables(spark, folder, shop.PRODUCTS, shop.INVENTORY)
    return shop_checks.find_stock_mismatches(products, inventory)


def reconcile_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find differences between shop products and their current versions in the warehouse."""
    products, versions = read_tables(
        spark, folder, shop.PRODUCTS, star.PRODUCT_VERSIONS
    )
    return shop_checks.find_product_drift(products, versions)


def _run_check_per_table(
    spark: SparkSession, tables: Sequence[Table], check: Callable[[Table], DataFrame]
) -> DataFrame:
    return union_all(
        result_df.select(lit(Extracts.name_of(table)).alias("table_name"), "*")
        for table, result_df in zip(tables, parallel_map(spark, check, tables))
    )

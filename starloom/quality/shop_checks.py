"""Data quality checks to run on shop data before an incremental warehouse load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from starloom.history.versions import ATTRIBUTE_COLUMNS, get_current_versions
from starloom.model import shop
from starloom.model.table import Table
from starloom.operators.frames import matching_labels, union_all
from starloom.operators.joins import lookup
from starloom.quality.constraints import find_orphans
from starloom.scratch import materialize_if_large
from starloom.sources.extracts import Source


def find_duplicate_natural_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return duplicate natural keys, flagging those whose rows have conflicting attributes."""
    variants = (
        df.where(col(table.natural_key).isNotNull())
        .groupBy(table.attributes)
        .agg(
            count("*").alias("row_count"),
            F.min(table.key).alias("first_id"),
            F.max(table.key).alias("last_id"),
        )
    )
    return (
        variants.groupBy(col(table.natural_key).alias("key_value"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
            (count("*") > 1).alias("conflicting"),
        )
        .where(col("row_count") > 1)
    )


def find_duplicate_rows(table: Table, df: DataFrame) -> DataFrame:
    """Find rows whose attributes all match those of a row with a lower ID."""
    records = df.select(table.key, struct(table.attributes)).toDF("row_id", "entry")
    duplicate_groups = (
        records.groupBy("entry")
        .agg(F.min("row_id").alias("original_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return (
        lookup(records, materialize_if_large(duplicate_groups, "twins"), "entry")
        .where(col("row_id") != col("original_id"))
        .drop("entry")
    )


def find_foreign_key_violations(source: Source, table: Table) -> DataFrame:
    """Return every foreign key value in a shop table that has no matching parent row."""
    tables_by_name = {parent.name: parent for parent in shop.TABLES}
    df = source.read(table)
    return union_all(
        find_orphans(
            table, df, field, source.read(tables_by_name[field.references])
        ).select(
            col(table.key).alias("row_id"),
            lit(field.name).alias("column_name"),
            col(field.name).alias("missing_id"),
        )
        for field in table.foreign_keys
    )


def find_stock_mismatches(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return products whose stock quantity differs from their total inventory quantity."""
    inventory_totals = inventory.groupBy("product_id").agg(
        F.sum("quantity").alias("inventory_total"),
        count_distinct("location").alias("locations"),
    )
    difference = col("stock_quantity") - col("inventory_total")
    return (
        products.join(inventory_totals, "product_id", "left")
        .fillna({"inventory_total": 0, "locations": 0})
        .where(difference != 0)
        .select(
            "product_id",
            "stock_quantity",
            "inventory_total",
            difference.alias("difference"),
            "locations",
        )
    )


def find_product_drift(products: DataFrame, versions: DataFrame) -> DataFrame:
    """Return products that differ between the shop and the current dimension versions."""
    shop_attrs = col("shop")
    warehouse_attrs = col("warehouse")
    differing_columns = matching_labels(
        {
            name: ~shop_attrs[name].eqNullSafe(warehouse_attrs[name])
            for name in ATTRIBUTE_COLUMNS
        }
    )
    status = (
        when(warehouse_attrs.isNull(), "shop_only")
        .when(shop_attrs.isNull(), "warehouse_only")
        .otherwise("different")
    )
    current_versions = get_current_versions(versions).select(
        "product_id", struct(*ATTRIBUTE_COLUMNS).alias("warehouse")
    )
    return (
        products.select("product_id", struct(*ATTRIBUTE_COLUMNS).alias("shop"))
        .join(current_versions, "product_id", "full")
        .where(~shop_attrs.eqNullSafe(warehouse_attrs))
        .select(
            "product_id",
            status.alias("status"),
            when(status == "different", array_join(differing_columns, ",")).alias(
                "differing"
            ),
            shop_attrs["price"].alias("shop_price"),
            warehouse_attrs["price"].alias("warehouse_price"),
        )
    )

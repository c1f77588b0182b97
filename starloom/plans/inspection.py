"""Inspect load results: control totals, and rows joined to their parent tables' attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from starloom.model import star
from starloom.model.table import MONEY_TOTAL, Table
from starloom.operators.bitmaps import (
    bitmap_bit_mask,
    decode_bitmap_word,
    bitmap_word_index,
)
from starloom.operators.frames import create_small_df, union_all
from starloom.operators.joins import lookup
from starloom.sources.extracts import Source
from starloom.sources.store import Release

# A table's control total is the sum of whichever of these columns it has.
_MEASURES = ("price", "quantity", "total_amount")


def compute_control_totals(release: Release, tables: Sequence[Table]) -> DataFrame:
    """Return each table's ``row_count`` and the ``total`` of its prices, quantities or amounts."""

    def select_measure(table: Table) -> DataFrame:
        measure = next((name for name in _MEASURES if name in table.columns), "NULL")
        return release.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "1 AS row",
            f"CAST({measure} AS decimal(12,2)) AS value",
        )

    return (
        union_all([_placeholder_rows(release, tables), *map(select_measure, tables)])
        .groupBy("table_name")
        .agg(
            count("row").alias("row_count"),
            F.sum("value").cast(MONEY_TOTAL).alias("total"),
        )
    )


def compare_row_counts(
    releases: Mapping[str, Release], tables: Sequence[Table]
) -> DataFrame:
    """Return one row per table, with a row count column for each named release."""
    labelled_dfs = [
        release.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"'{label}' AS release"
        )
        for label, release in releases.items()
        for table in tables
    ]
    return (
        union_all(
            [_placeholder_rows(next(iter(releases.values())), tables), *labelled_dfs]
        )
        .groupBy("table_name")
        .agg(*[count_if(col("release") == label).alias(label) for label in releases])
    )


def join_parent_tables(
    source: Source, df: DataFrame, parent_columns: Mapping[Table, list[str]]
) -> DataFrame:
    """Add ``parent_columns`` to ``df`` by joining each parent table on its primary key."""
    joined = df
    for parent, columns in parent_columns.items():
        parent_df = source.read(parent).select(parent.key, *columns)
        joined = lookup(joined, parent_df, parent.key, keys_from=df)
    return joined


def compute_monthly_metrics(warehouse: Release) -> DataFrame:
    """Aggregate warehouse orders, revenue, shipments and distinct product names by order month.

    Product names are joined to a per-product bitmap of months to avoid joining them to every order.
    """
    facts = warehouse.read(star.FACT_ORDERS).selectExpr(
        "order_id", "product_scd_id", "order_date_id AS date_id", "total_amount"
    )
    date_columns = {star.DIM_DATE: ["year", "month"]}
    orders = join_parent_tables(
        warehouse, facts.dropna(subset="product_scd_id"), date_columns
    )
    orders = orders.withColumn("period", expr("year * 12 + month - 1"))
    month_bitmaps = orders.groupBy(
        "product_scd_id", bitmap_word_index("period").alias("word")
    ).agg(bit_or(bitmap_bit_mask("period")).alias("bits"))
    name_counts = (
        month_bitmaps.join(warehouse.read(star.DIM_PRODUCT), "product_scd_id")
        .groupBy("product_name", "word")
        .agg(bit_or("bits").alias("bits"))
        .select(
            "product_name", explode(decode_bitmap_word("word", "bits")).alias("period")
        )
        .groupBy("period")
        .agg(count("product_name").alias("product_names"))
    )
    shipment_counts = warehouse.read(star.FACT_SHIPMENTS).groupBy("order_id").count()
    return (
        orders.join(shipment_counts, "order_id", "left")
        .groupBy("period")
        .agg(
            expr("int(period DIV 12)").alias("year"),
            expr("period % 12 + 1").alias("month"),
            count("*").alias("order_count"),
            F.sum("total_amount").alias("revenue"),
            F.sum(zeroifnull("count")).alias("shipment_count"),
        )
        .join(name_counts, "period")
        .drop("period")
    )


def product_name_report(before: Release, after: Release) -> DataFrame:
    """Report changes between two releases by product name, with version counts and fact totals."""
    prior_versions = before.read(star.DIM_PRODUCT).select(
        "product_scd_id", lit(True).alias("known")
    )
    versions = after.read(star.DIM_PRODUCT).join(
        prior_versions, "product_scd_id", "left"
    )
    orders = after.read(star.FACT_ORDERS)
    shipments = after.read(star.FACT_SHIPMENTS)
    enriched_orders = orders.join(
        shipments.groupBy("order_id").count(), "order_id", "left"
    )
    fact_totals = (
        union_all([enriched_orders, after.read(star.FACT_INVENTORY)])
        .groupBy("product_id")
        .agg(
            count("order_id").alias("orders"),
            F.sum("total_amount").alias("amount"),
            F.sum("count").alias("shipments"),
            count("inventory_id").alias("counts"),
        )
    )
    latest_names = versions.groupBy("product_id").agg(
        max_by("product_name", "product_scd_id").alias("product_name")
    )
    version_struct = struct(
        "product_scd_id", "price", "product_description", "start_date"
    )
    is_new = isnotnull("product_scd_id") & isnull("known")
    new_version = when(F.max("known"), F.max(when(is_new, version_struct)))
    action = when(new_version.isNotNull(), "versioned").when(
        F.max("known"), "unchanged"
    )
    return (
        union_all([versions, fact_totals.join(latest_names, "product_id")])
        .groupBy("product_name")
        .agg(
            action.otherwise("added").alias("action"),
            count("product_scd_id").alias("versions"),
            count_if("current_flag").alias("current_versions"),
            new_version["price"].alias("new_price"),
            new_version["product_description"].alias("new_description"),
            new_version["start_date"].alias("new_start_date"),
            zeroifnull(F.sum("orders")).alias("order_count"),
            zeroifnull(F.sum("amount")).cast(MONEY_TOTAL).alias("revenue"),
            zeroifnull(F.sum("shipments")).alias("shipment_count"),
            zeroifnull(F.sum("counts")).alias("inventory_rows"),
        )
    )


def _placeholder_rows(release: Release, tables: Sequence[Table]) -> DataFrame:
    """Return placeholder rows that keep empty tables in a summary without affecting aggregates."""
    rows = [{"table_name": table.name} for table in tables]
    return create_small_df(release.spark, rows, "table_name string")

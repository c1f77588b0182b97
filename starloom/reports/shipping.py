"""Order fulfilment and supplier lead time reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    isnull,
    max_by,
    try_divide,
    when,
    zeroifnull,
)


def summarise_fulfilment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each order's shipment count, shipment dates and latest status by shipment ID."""
    shipment_stats = shipments.groupBy("order_id").agg(
        count("*").alias("shipment_count"),
        F.min("shipment_date").alias("first_shipped"),
        F.max("shipment_date").alias("last_shipped"),
        max_by("status", "shipment_id").alias("latest_status"),
    )
    return orders.join(shipment_stats, "order_id", "left").select(
        "order_id",
        "order_date",
        zeroifnull("shipment_count").alias("shipment_count"),
        "first_shipped",
        "last_shipped",
        datediff("first_shipped", "order_date").alias("days_to_ship"),
        "latest_status",
    )


def compute_lead_times(
    orders: DataFrame, shipments: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the mean, median and 90th percentile of days from order to shipment per supplier.

    Lead times are whole days, so exact percentiles can be computed from a histogram. It has one
    row per supplier and lead time, regardless of order volume.
    """
    lead_days = datediff("shipment_date", "order_date")
    histogram = (
        orders.join(
            shipments.select("order_id", "shipment_date").distinct(), "order_id", "left"
        )
        .groupBy("order_id", "product_id")
        .agg(F.min(when(lead_days >= 0, lead_days)).alias("days"))
        .groupBy("product_id", "days")
        .count()
        .join(products, "product_id")
        .groupBy("supplier_id", "days")
        .agg(F.sum("count").alias("orders"))
        .withColumn("shipped", when(isnull("days"), 0).otherwise(col("orders")))
    )
    supplier_window = Window.partitionBy("supplier_id")

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("in_all") * percent, col("days")))

    lead_time_stats = (
        histogram.withColumn(
            "so_far", F.sum("shipped").over(supplier_window.orderBy("days"))
        )
        .withColumn("in_all", F.sum("shipped").over(supplier_window))
        .groupBy("supplier_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("shipped").alias("shipped_count"),
            try_divide(F.sum(expr("days * shipped")), F.sum("shipped")).alias(
                "mean_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )
    return suppliers.select("supplier_id", "supplier_name").join(
        lead_time_stats, "supplier_id"
    )

"""Audit product versions for SCD2 integrity violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, struct, when

from starloom.history.versions import needs_new_version
from starloom.model.star import OPEN_END_TIMESTAMP
from starloom.operators.frames import matching_labels, union_all
from starloom.operators.joins import lookup
from starloom.operators.timeline import Timeline


def audit_versions(versions: DataFrame) -> DataFrame:
    """Return one row per version and violation. Valid versions produce no rows."""
    return union_all(
        check(versions)
        for check in (
            _audit_row_consistency,
            _audit_current_version_count,
            _audit_continuity,
        )
    )


def _audit_row_consistency(versions: DataFrame) -> DataFrame:
    start = col("start_date")
    end = col("end_date")
    is_current = col("current_flag")
    return _explode_violations(
        versions,
        undated=start.isNull() | end.isNull(),
        unflagged=is_current.isNull(),
        inverted=end < start,
        flag_mismatch=is_current != (end == OPEN_END_TIMESTAMP),
    )


def _audit_current_version_count(versions: DataFrame) -> DataFrame:
    """Check that each product has exactly one current version."""
    scd_id = col("product_scd_id")
    product_stats = versions.groupBy("product_id").agg(
        F.max(scd_id).alias("product_scd_id"),
        F.max(when(col("current_flag"), scd_id)).alias("open_id"),
        count_if("current_flag").alias("current"),
    )
    multiple_current = product_stats.where(col("current") > 1).select(
        "product_id", "open_id"
    )
    current_versions = versions.where("current_flag").select("product_id", scd_id)
    extra_current = _explode_violations(
        lookup(current_versions, multiple_current, "product_id"),
        extra_current=scd_id < col("open_id"),
    )
    return extra_current.union(
        _explode_violations(product_stats, no_current=col("current") == 0)
    )


def _audit_continuity(versions: DataFrame) -> DataFrame:
    """Check that each dated version starts where the previous one ends and differs from it."""
    compare_columns = ("end_date", "price", "product_description")
    dated_versions = versions.select(
        "product_id", "product_scd_id", "start_date", *compare_columns
    ).dropna(subset=["start_date", "end_date"])
    timeline = Timeline.of(
        dated_versions, "product_id", ["start_date", "product_scd_id"]
    )
    start = col("start_date")
    previous = col("previous")
    return _explode_violations(
        timeline.with_neighbours(*compare_columns).rows.where(previous.isNotNull()),
        gap=start > previous["end_date"],
        overlap=start < previous["end_date"],
        no_change=~needs_new_version(
            previous, struct(*compare_columns), null_safe=True
        ),
    )


def _explode_violations(versions: DataFrame, **conditions: Column) -> DataFrame:
    violation = explode(matching_labels(conditions)).alias("problem")
    return versions.select("product_scd_id", "product_id", violation)

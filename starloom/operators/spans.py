"""Date spans per key, and range joins by key and day.

A span is the half-open interval from ``first_day`` to ``end_day`` (exclusive), in day numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from starloom.operators.joins import lookup
from starloom.operators.skew import build_hot_key_table, key_hash
from starloom.scratch import materialize

# Keys with more spans than this use an equi-join on the day instead of a range check per span.
MANY_SPANS = 100


def resolve_overlaps(spans: DataFrame, key: str) -> DataFrame:
    """Split each key's spans so that every day keeps only the maximum ``value`` that covers it.

    A key's span boundaries divide its timeline into segments, numbered by ``step``. Spans with the
    same start day produce one candidate value per segment they cover (a single segment unless spans
    overlap), and the maximum candidate is kept. All windows run over distinct days, so their size
    is bounded by the date range regardless of how many spans a key has.
    """
    spans = spans.where("first_day < end_day")
    boundary_window = Window.partitionBy(key).orderBy("first_day")
    segments = (
        spans.select(key, explode(array("first_day", "end_day")).alias("first_day"))
        .distinct()
        .withColumn("step", row_number().over(boundary_window))
        .withColumn("end_day", lead("first_day").over(boundary_window))
    )
    longest_first = Window.partitionBy(key, "first_day").orderBy(desc("end_day"))
    first_uncovered_step = coalesce(
        lead("last_step").over(longest_first) + 1, "first_step"
    )
    max_per_segment = (
        spans.groupBy(key, "first_day", "end_day")
        .agg(F.max("value").alias("value"))
        .join(
            segments.selectExpr(key, "end_day", "step AS last_step"), [key, "end_day"]
        )
        .join(
            segments.selectExpr(key, "first_day", "step AS first_step"),
            [key, "first_day"],
        )
        .withColumns(
            {
                "first_step": first_uncovered_step,
                "value": F.max("value").over(longest_first),
            }
        )
        .select(
            key, explode(sequence("first_step", "last_step")).alias("step"), "value"
        )
        .groupBy(key, "step")
        .agg(F.max("value").alias("value"))
    )
    return max_per_segment.join(segments, [key, "step"]).drop("step")


def range_join(
    rows: DataFrame, spans: DataFrame, key: str, day: Column, how: str
) -> DataFrame:
    """Join each row to the span of its key that contains its ``day``. The spans must not overlap.

    Normally each row is checked against its key's few spans. Keys with many spans are exploded to
    one row per day, so a key that is hot on both sides does not cost O(rows * spans).
    """
    in_span = (col("first_day") <= day) & (day < col("end_day"))
    hot_keys_df = build_hot_key_table(spans, [key], MANY_SPANS)
    if hot_keys_df.isEmpty():
        return lookup(rows, spans, key, how, where=in_span)
    hot_keys_df = materialize(hot_keys_df, "crowded-keys")
    ((min_day, max_day),) = rows.agg(
        zeroifnull(F.min(day)), zeroifnull(F.max(day))
    ).collect()

    def flag_hot_keys(df: DataFrame) -> DataFrame:
        return lookup(
            df.withColumn("_hash", key_hash([key])), hot_keys_df, "_hash", "left"
        )

    is_hot = isnotnull("_pieces")
    span_days = expr(
        f"sequence(greatest(first_day, {min_day}), least(end_day - 1, {max_day}))"
    )
    spans_in_range = spans.where(f"first_day <= {max_day} AND end_day > {min_day}")
    exploded_day = explode(when(is_hot, span_days).otherwise(lit([0])))
    exploded_spans = materialize(
        flag_hot_keys(spans_in_range).select(*spans.columns, exploded_day.alias("_day"))
    )
    rows_with_day = flag_hot_keys(rows).select(
        *rows.columns, when(is_hot, day).otherwise(0).alias("_day")
    )
    return lookup(
        rows_with_day, exploded_spans, [key, "_day"], how, where=in_span
    ).drop("_day")

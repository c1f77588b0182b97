"""Clean, parse and validate feed records, separating accepted records from rejected ones.

Fields are trimmed of spaces, and blanks become null. Text is then truncated to its declared length;
numbers and dates are parsed strictly. A record is rejected if a required field is null or a number
or date is invalid. The whole record is rejected, and every validation error is reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.parsing import parse_date, parse_int, parse_money
from starloom.functions.text import truncate_text, trimmed
from starloom.model.feeds import Feed
from starloom.model.table import MONEY, Field
from starloom.operators.frames import any_of, with_columns_no_pushdown
from starloom.operators.sizes import repartition_small_scan
from starloom.scratch import materialize
from starloom.sources.csv import CORRUPT_RECORD_COLUMN, malformed_reason
from starloom.sources.store import PARQUET_CODEC, Run

_PARSERS = {MONEY: parse_money, "int": parse_int, "date": parse_date}
_REJECT_REASONS = {MONEY: "bad_money", "int": "bad_int", "date": "bad_date"}


@dataclass(frozen=True)
class StagedFeed:
    """A staging table of a feed's validated records."""

    screened: DataFrame
    feed: Feed

    @property
    def accepted(self) -> DataFrame:
        return accepted(self.screened)

    @property
    def rejected(self) -> DataFrame:
        return rejected(self.screened, self.feed)


def clean_text(field: Field) -> Column:
    """Trim a text field and truncate it to its declared length. Blank values become null."""
    return truncate_text(trimmed(field.name), field.length).alias(field.name)


def validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate every record in a single pass, without a shuffle.

    The result has the typed fields, a ``rejected`` flag and, for rejected records, the original
    values in the ``raw`` struct. Error details are deferred to :func:`rejected`, which computes
    them only for those few records.
    """
    corrupt_columns = (
        [CORRUPT_RECORD_COLUMN] if CORRUPT_RECORD_COLUMN in records.columns else []
    )
    parsers = {
        f"_{f.name}": _PARSERS[f.type] for f in feed.fields if f.type in _PARSERS
    }
    trimmed_df = records.withColumns(
        {f"_{name}": trimmed(name) for name in feed.columns}
    )
    typed_df = with_columns_no_pushdown(
        trimmed_df, {name: parse(col(name)) for name, parse in parsers.items()}
    )
    fields = [
        truncate_text(col(f"_{f.name}"), f.length).alias(f.name) for f in feed.fields
    ]
    raw_struct = struct(feed.columns + corrupt_columns).alias("raw")
    is_rejected = any_of(map(_is_invalid, _checked_fields(feed)))
    if corrupt_columns:
        is_rejected |= isnotnull(f"raw.{CORRUPT_RECORD_COLUMN}")
    return (
        typed_df.select("file_name", "line_no", *fields, raw_struct)
        .withColumn("rejected", is_rejected)
        .withColumn("raw", when(col("rejected"), col("raw")))
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return validated.where("NOT rejected").drop("rejected", "raw")


def rejected(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw values of rejected records, with their validation errors in ``problems``."""
    field_errors = [
        when(_is_invalid(field), _field_problem(field))
        for field in _checked_fields(feed)
    ]
    problems = array_compact(array(field_errors))
    if CORRUPT_RECORD_COLUMN in validated.schema["raw"].dataType.names:
        # A malformed record's fields may be misaligned, so report only a record-level error.
        record = col("raw")[CORRUPT_RECORD_COLUMN]
        record_error = _problem_struct(
            "*", record, malformed_reason(record, len(feed.fields))
        )
        problems = when(record.isNotNull(), array(record_error)).otherwise(problems)
    raw_columns = [f"raw.{name}" for name in feed.columns]
    return validated.where("rejected").select(
        "file_name", "line_no", *raw_columns, problems.alias("problems")
    )


def get_valid_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Validate the records and return only the accepted ones."""
    return accepted(validate_records(records, feed))


def stage_records(
    records: DataFrame, feed: Feed, without: Sequence[str] = ()
) -> StagedFeed:
    """Write validated records to a staging table, so that a multi-table load parses them once.

    ``without`` lists optional text fields to drop because the load does not need them.
    """
    repartitioned = repartition_small_scan(records, "file_name", "line_no")
    validated = validate_records(repartitioned, feed).drop(*without)
    return StagedFeed(
        materialize(validated, f"{feed.name}-staging", compression=PARQUET_CODEC), feed
    )


def quarantine_rejects(run: Run, records: DataFrame, feed: Feed) -> DataFrame:
    """Store the full rejected records, and return one row per error to report to the sender."""
    quarantined = run.append(
        feed.rejects, rejected(validate_records(records, feed), feed)
    )
    return quarantined.select(
        lit(feed.name).alias("feed"), "file_name", "line_no", inline("problems")
    )


def _checked_fields(feed: Feed) -> list[Field]:
    return [field for field in feed.fields if field.required or field.type in _PARSERS]


def _is_invalid(field: Field) -> Column:
    """Return whether a typed field failed to parse, or is required but missing."""
    is_null = isnull(field.name)
    return (
        is_null
        if field.required
        else is_null & trimmed(f"raw.{field.name}").isNotNull()
    )


def _field_problem(field: Field) -> Column:
    raw = col(f"raw.{field.name}")
    reason = when(trimmed(raw).isNotNull(), _REJECT_REASONS.get(field.type)).otherwise(
        "missing"
    )
    return _problem_struct(field.name, raw, reason)


def _problem_struct(column_name: str, raw_value: Column, reason: Column) -> Column:
    name_col = lit(column_name).alias("column_name")
    return struct(name_col, raw_value.alias("raw_value"), reason.alias("reason"))

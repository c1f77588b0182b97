"""Helpers for building small test tables and collecting results as plain Python values."""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starloom.model import shop
from starloom.model.table import MONEY, Table
from starloom.statements import is_complete

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(10, 2),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_arrow_table(table_or_ddl: Table | str, rows: Iterable[Sequence]) -> pa.Table:
    ddl = table_or_ddl if isinstance(table_or_ddl, str) else table_or_ddl.schema
    fields = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame, padding rows that are shorter than the schema with nulls."""
    return spark.createDataFrame(make_arrow_table(table_or_ddl, rows))


def write_extracts(directory: Path, tables: Mapping[Table, Iterable[Sequence]]) -> str:
    directory.mkdir(exist_ok=True)
    for table, rows in tables.items():
        prefix = "shop_" if table in shop.TABLES else ""
        pq.write_table(
            make_arrow_table(table, rows), directory / f"{prefix}{table.name}.parquet"
        )
    return str(directory)


def write_csv(
    path: Path, records: Sequence, num_columns: int = 12, line_end: str = "\n"
) -> str:
    """Write a CSV file as upstream systems do, with a byte-order mark and arbitrary header names."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        header = [f" field {index}" for index in range(num_columns)]
        csv.writer(file, lineterminator=line_end).writerows([header, *records])
    return str(path)


def values(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*[table[name].to_pylist() for name in columns or table.column_names])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(directory: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(result: pa.Table, statement: str, directory: str | Path) -> None:
    """Assert that the result matches DuckDB on every column the SQL statement returns."""
    cursor = connect_duckdb(directory).execute(statement)
    columns = [column[0] for column in cursor.description]
    assert (columns == result.column_names) == is_complete(statement)
    assert _count_rows(values(result, *columns)) == _count_rows(cursor.fetchall())


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _count_rows(rows: Iterable[tuple]) -> Counter:
    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return Counter(tuple(map(normalize, row)) for row in rows)

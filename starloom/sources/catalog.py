"""Register source and warehouse tables with Spark SQL, and verify that they are readable."""

from __future__ import annotations

from collections.abc import Iterable
from posixpath import commonprefix, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from starloom.files import HadoopFileSystem
from starloom.model.table import Table
from starloom.operators.frames import any_of, union_all
from starloom.sources.database import Database
from starloom.sources.extracts import Extracts
from starloom.sources.store import Release

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


def register_extracts(
    extracts: Extracts, tables: Iterable[Table], schema: str, schema_location: str
) -> None:
    """Register extracts as external tables in a catalog schema. This is idempotent.

    No data is copied; ``schema_location`` only sets where the catalog would put managed tables.
    """
    spark = extracts.spark
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
        [schema, schema_location],
    )
    for table in tables:
        name = f"{schema}.{extracts.name_of(table)}"
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)
        else:
            table_schema = extracts.read(table).schema
            spark.catalog.createTable(
                name, extracts.path_of(table), "parquet", table_schema
            )


def register_jdbc_catalog(database: Database, catalog: str) -> None:
    """Expose a database's tables as ``<catalog>.<schema>.<table>`` for this session only."""
    options = {"url": database.url, **database.properties}
    database.spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG)
    for name, value in options.items():
        database.spark.conf.set(f"spark.sql.catalog.{catalog}.{name}", value)


def register_temp_views(release: Release) -> None:
    """Register a release's tables as temporary views. Later runs do not affect them."""
    for name in release.table_names:
        release.read_named(name).createOrReplaceTempView(name)


def publish_views(release: Release, schema: str) -> None:
    """Create or replace a persistent view of each table in a release, for SQL-only clients."""
    spark = release.spark
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [schema])
    for name in release.table_names:
        paths = release.paths_of(name)
        base_dir = dirname(commonprefix(paths))
        parts = ",".join(path.removeprefix(f"{base_dir}/") for path in paths)
        path_glob = f"{HadoopFileSystem(spark).qualified(base_dir)}/{{{parts}}}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{path_glob}`"
        )


def inspect_schema(spark: SparkSession, schema: str) -> DataFrame:
    """Profile each table in a catalog schema: row and column counts, ID range and nulls."""
    tables = spark.sql("SHOW TABLES IN IDENTIFIER(?)", [schema]).collect()
    names = [table.tableName for table in tables if not table.isTemporary]
    if not names:
        raise ValueError(f"{schema} holds no tables")
    return union_all(
        _profile_table(name, spark.table(f"{schema}.{name}")) for name in names
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    id_column = df.columns[0]
    return df.agg(
        lit(name).alias("table_name"),
        lit(id_column).alias("id_column"),
        lit(len(df.columns)).alias("column_count"),
        count("*").alias("row_count"),
        F.min(id_column).try_cast("bigint").alias("min_id"),
        F.max(id_column).try_cast("bigint").alias("max_id"),
        count_if(any_of(map(isnull, df.columns))).alias("rows_with_null"),
    )

"""Run the source import on a directory of extracts."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from starloom.model import shop
from starloom.scratch import new_folder
from starloom.sources.catalog import register_extracts, inspect_schema
from starloom.sources.extracts import Extracts


def shop_source_import(spark: SparkSession, folder: str) -> DataFrame:
    """Register the shop tables in a catalog schema, then profile them to verify the import."""
    extracts = Extracts(spark, folder)
    schema = f"shop_{sha256(extracts.folder.encode()).hexdigest()[:12]}"
    register_extracts(extracts, shop.TABLES, schema, new_folder(spark, "schema"))
    return inspect_schema(spark, schema)

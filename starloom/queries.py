"""Registry of queries by name. Each takes a SparkSession and a path, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from starloom.history import queries as history
from starloom.matching import queries as matching
from starloom.plans import feed_queries, top_up_queries
from starloom.predictions import queries as predictions
from starloom.quality import queries as quality
from starloom.reports import queries as reports
from starloom.sources import queries as sources
from starloom.staging import queries as staging

_MODULES = (
    sources,
    staging,
    feed_queries,
    top_up_queries,
    history,
    quality,
    reports,
    matching,
    predictions,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

"""Submit independent Spark jobs concurrently, so small jobs use cores left idle by large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to all items concurrently and return the results in input order.

    The threads inherit the caller's job group and scratch scope. If a call fails, the others finish
    before the error is raised, so that no writes are in flight while the caller cleans up.
    """
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run the given callables concurrently and return their results in input order."""
    return parallel_map(spark, lambda func: func(), funcs)

"""Submit independent Spark jobs concurrently, so one job's stragglers overlap with other jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, *funcs: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list:
    """Run the callables in threads that inherit the caller's job group; return results in order.

    All callables finish before the first failure is raised, so completed work is preserved.
    """
    with ThreadPoolExecutor(min(at_once, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> dict[Item, Result]:
    """Apply ``func`` to each item concurrently and return the results keyed by item."""
    items = list(items)
    funcs = (partial(func, item) for item in items)
    return dict(zip(items, run_concurrently(spark, *funcs, at_once=at_once)))

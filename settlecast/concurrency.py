"""Run independent Spark actions concurrently so that small jobs can share the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLELISM_SETTING = "spark.settlecast.concurrentActions"
DEFAULT_PARALLELISM = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    Threads inherit the caller's job group and tags. The first exception in input order is
    re-raised, and any actions that have not yet started are cancelled.
    """
    pool = ThreadPoolExecutor(
        int(spark.conf.get(PARALLELISM_SETTING, str(DEFAULT_PARALLELISM)))
    )
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)

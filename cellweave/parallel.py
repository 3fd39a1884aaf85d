"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 6


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run ``jobs`` concurrently and return their results in submission order.

    This lets one job use the cores left idle by another's straggler tasks. Jobs inherit the
    caller's job group and scheduler pool. Exceptions are raised after the other jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

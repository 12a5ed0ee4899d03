"""Run independent iterative jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run ``jobs`` in parallel threads, so that each can use the executors that the others leave idle.

    Each job inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]

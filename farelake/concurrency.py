"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` in a thread pool and return their results in submission order.

    A job's final tasks and commit leave most executors idle, so other jobs can use that capacity.
    All jobs finish before an exception is raised, so none is still writing when the caller retries.
    Jobs inherit the caller's job group, so cancelling the group or stopping its stream cancels them.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

"""Test concurrent job execution."""

from __future__ import annotations

import threading
import time

import pytest

from farelake.concurrency import run_concurrently
from tests.builders import SimulatedStop


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(2, timeout=30)

    def job() -> str:
        start_barrier.wait()
        return sc.getLocalProperty("spark.scheduler.pool")

    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert run_concurrently(spark, job, job, spark.range(3).count) == [
            "nightly",
            "nightly",
            3,
        ]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_failure_is_raised_only_after_other_jobs_complete(spark):
    completed = []

    def fail() -> None:
        raise SimulatedStop

    with pytest.raises(SimulatedStop):
        run_concurrently(spark, fail, lambda: completed.append(time.sleep(0.3)))
    assert completed

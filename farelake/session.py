"""Spark session setup for the CLI and tests. The library itself accepts any session."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Enough for a year of weekly partitions. A task that exceeds this limit sorts its remaining rows.
MAX_OPEN_FILES = 64

# Maps (session, config key) to the original value and the active overrides, most recent first.
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, list[str]]] = {}
_conf_lock = threading.Lock()


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the ``spark-submit`` master or local mode."""
    builder = SparkSession.builder.appName("farelake").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value.

    Overrides from concurrent jobs may overlap. The original value is restored when the last one exits.
    """
    with _conf_lock:
        current_value = spark.conf.get(key)
        spark.conf.set(key, value)
        original_value, active_overrides = _conf_overrides.setdefault(
            (spark, key), (current_value, [])
        )
        active_overrides.insert(0, value)
    try:
        yield
    finally:
        with _conf_lock:
            active_overrides.remove(value)
            if not active_overrides:
                del _conf_overrides[spark, key]
            spark.conf.set(
                key, active_overrides[0] if active_overrides else original_value
            )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers, so a task keeps one file open per partition.

    Otherwise each task first buffers all its rows, uncompressed, to sort them by partition.
    """
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )

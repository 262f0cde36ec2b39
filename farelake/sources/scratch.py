"""Intermediate results in the cluster's shared checkpoint folder.

A snapshot is a DataFrame materialized as Parquet. It truncates lineage, survives executor loss, and
has a known size, so the planner broadcasts it in a join only if it is small and otherwise shuffles it
with adaptive skew handling.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.storage import StoragePath, WorkFolder


def create_work_folder(spark: SparkSession) -> WorkFolder:
    """A fresh folder under ``spark.checkpoint.dir``."""
    return WorkFolder(StoragePath(spark, _get_checkpoint_root(spark)) / "farelake")


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and return the snapshot, which is kept until the application exits."""
    return SnapshotSeries().store(rows)


@contextmanager
def temporary_snapshot(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`snapshot`, but delete the snapshot when the context exits."""
    folder = create_work_folder(rows.sparkSession)
    try:
        yield _store(rows, folder)
    finally:
        folder.remove()


@contextmanager
def temporary_snapshots() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`snapshot` whose snapshots are all deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary_snapshot(rows))


class SnapshotSeries:
    """Successive snapshots of an iterative computation. Only the latest is retained."""

    def __init__(self) -> None:
        self._folder: WorkFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous snapshot, which ``rows`` may depend on."""
        folder = create_work_folder(rows.sparkSession)
        snapshot_df = _store(rows, folder)
        folder.remove_on_exit()
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return snapshot_df


def _store(rows: DataFrame, folder: WorkFolder) -> DataFrame:
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint folder for local mode, which is kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="farelake-", ignore_cleanup_errors=True)

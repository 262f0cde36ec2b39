"""Path utilities for any Hadoop file system, and a small persistent, versioned JSON record."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class StoragePath:
    """A file or folder on a Hadoop-compatible file system: local, HDFS or object storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._handles: tuple[Any, Any] | None = None

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._path}/{name}")

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self._spark, self._path.rpartition("/")[0])

    def absolute(self) -> StoragePath:
        """Return the fully qualified path, including the scheme, as the catalog requires."""
        fs, path = self._open()
        return StoragePath(self._spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size of this file or folder in bytes, or 0 if it does not exist."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def data_names(self) -> list[str]:
        """List the names in this folder, excluding hidden entries that Spark ignores."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(
            name for name in names if "=" in name or not name.startswith(("_", "."))
        )

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last entry name in sort order that matches ``pattern``, or None if none match."""
        fs, path = (self / pattern)._open()
        matches = fs.globStatus(path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        fs, path = self._open()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: StoragePath) -> None:
        """Move this file or folder to a path that does not exist yet."""
        fs, path = self._open()
        _, destination = target._open()
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self} to {target}")

    def move_data_into(self, target: StoragePath) -> None:
        """Move this folder's files into the matching partitions of ``target``. Idempotent.

        The folder is passed to Hadoop's output committer as the output of one committed task, so its
        files are merged as in any Spark write, without listing them in Python.
        """
        task_output = target / "_temporary" / "0" / "task_0"
        if self.exists():
            self.rename(task_output)
        if task_output.exists():
            target.commit_output()

    def commit_output(self) -> None:
        """Merge the pending output of committed tasks into this folder."""
        jvm = self._spark.sparkContext._jvm
        hadoop_conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        job = getattr(jvm, "org.apache.hadoop.mapreduce.Job").getInstance(hadoop_conf)
        job.getConfiguration().setInt(
            "mapreduce.fileoutputcommitter.algorithm.version", 1
        )
        committer_class = getattr(
            jvm, "org.apache.hadoop.mapreduce.lib.output.FileOutputCommitter"
        )
        committer_class(self._open()[1], job).commitJob(job)

    def _open(self) -> tuple[Any, Any]:
        """Return the cached Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        if self._handles is None:
            sc = self._spark.sparkContext
            path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self._path)
            self._handles = path.getFileSystem(sc._jsc.hadoopConfiguration()), path
        return self._handles


class WorkFolder(StoragePath):
    """A folder with a unique random name. For safety, the library deletes no other kind of folder."""

    def __init__(self, parent: StoragePath) -> None:
        self.name = uuid.uuid4().hex
        super().__init__(parent._spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must already exist."""
        fs, path = self._open()
        fs.deleteOnExit(path)


class Ledger:
    """A persistent JSON record with atomic updates.

    Every version is a new numbered file that is renamed into place, so the folder also holds the
    version history. Assumes a single writer at a time.
    """

    def __init__(self, folder: StoragePath) -> None:
        self._versions = folder / "versions"
        self._draft = folder / "draft.json"

    def latest(self) -> dict[str, Any] | None:
        name = self._versions.last_name()
        return json.loads((self._versions / name).read_text()) if name else None

    def record(self, entry: dict[str, Any] | None) -> None:
        """Write ``entry`` as the latest version. None writes a tombstone, so the record reads as absent."""
        latest_name = self._versions.last_name()
        next_version = int(latest_name.removesuffix(".json")) + 1 if latest_name else 0
        self._draft.write_text(json.dumps(entry))
        self._draft.rename(self._versions / f"{next_version:012d}.json")

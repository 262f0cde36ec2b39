"""Per-file operations that run on the executors via ``mapInArrow``.

Python workers have no JVM, so they access storage through Arrow's file systems.
"""

from __future__ import annotations

import hashlib
import io
import re
import shutil
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from http.client import HTTPException
from typing import BinaryIO
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.schemas import FETCH_ATTEMPTS, REQUIRED, TIMESTAMP_NTZ

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Schema of the inspection results for landing files.
FILES_SCHEMA = "file_path STRING, file_year INT, file_month INT, layout STRING, status STRING, detail STRING"
SOUND = "sound"
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"
WRONG_TYPE = "wrong_type"

_IS_TIMESTAMP = {field.name: field.dataType == TIMESTAMP_NTZ for field in REQUIRED}
_CHUNK_BYTES = 8 * 2**20
_TIMEOUT_SECONDS = 120


def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each ``folder`` to one ``file_path`` per Parquet file, including empty files Spark skips."""
    for batch in batches:
        for row_index, folder in enumerate(batch["folder"].to_pylist()):
            fs, path = _open(folder)
            names = (
                entry.base_name
                for entry in fs.get_file_info(FileSelector(path))
                if entry.is_file
            )
            paths = [
                f"{folder}/{name}"
                for name in names
                if name.endswith(".parquet") and name[0] not in "_."
            ]
            if paths:
                yield batch.take([row_index] * len(paths)).set_column(
                    0, "file_path", pa.array(paths)
                )


def inspect_files(
    batches: Iterator[pa.RecordBatch], read_pages: bool = False
) -> Iterator[pa.RecordBatch]:
    """Validate each ``file_path`` and add its schema fingerprint (``layout``), ``status`` and ``detail``."""
    for batch in batches:
        results = [
            _inspect_file(location, read_pages)
            for location in batch["file_path"].to_pylist()
        ]
        for index, name in enumerate(("layout", "status", "detail")):
            batch = batch.append_column(
                name, pa.array((result[index] for result in results), pa.string())
            )
        yield batch


def copy_files(
    batches: Iterator[pa.RecordBatch], verify: bool = True
) -> Iterator[pa.RecordBatch]:
    """Copy each ``url`` to its ``file_path`` and emit one fetch log row per attempt."""
    for batch in batches:
        attempts = [file | _copy_file(file, verify) for file in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(attempts, to_arrow_schema(FETCH_ATTEMPTS))


def _inspect_file(location: str, read_pages: bool) -> tuple[str, str, str | None]:
    fs, path = _open(location)
    # Failing to open the file is a storage error, so let the task fail and be retried.
    with fs.open_input_file(path) as source:
        try:
            file = pq.ParquetFile(source)
            if read_pages:
                file.scan_contents()
        except (OSError, pa.ArrowInvalid) as error:
            return UNREADABLE, UNREADABLE, str(error)

    columns = [
        (column.path, column.physical_type, str(column.logical_type))
        for column in file.schema
    ]
    schema_hash = hashlib.sha256(repr(columns).encode()).hexdigest()
    types = {field.name.lower(): field.type for field in file.schema_arrow}
    if missing := [name for name in _IS_TIMESTAMP if name.lower() not in types]:
        return schema_hash, MISSING_COLUMN, ", ".join(missing)
    if mismatched := [
        name
        for name, is_timestamp in _IS_TIMESTAMP.items()
        if not _is_compatible_type(types[name.lower()], is_timestamp)
    ]:
        return (
            schema_hash,
            WRONG_TYPE,
            ", ".join(f"{name} is {types[name.lower()]}" for name in mismatched),
        )
    return schema_hash, SOUND, None


def _is_compatible_type(data_type: pa.DataType, expect_timestamp: bool) -> bool:
    if expect_timestamp:
        return pa.types.is_timestamp(data_type)
    return (
        pa.types.is_integer(data_type)
        or pa.types.is_floating(data_type)
        or pa.types.is_decimal(data_type)
    )


def _copy_file(file: dict, verify: bool) -> dict:
    """Copy a file to a hidden temporary path, optionally verify it, then rename it into place."""
    attempt = {"started_at": _utc_now(), "written_bytes": 0}
    fs, path = _open(file["file_path"])
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    try:
        with _open_source(file) as (source, status, expected_bytes):
            attempt |= {"http_status": status, "expected_bytes": expected_bytes}
            fs.create_dir(folder)
            with fs.open_output_stream(temp_path) as sink:
                shutil.copyfileobj(source, sink, _CHUNK_BYTES)
                attempt["written_bytes"] = sink.tell()
        if verify:
            if expected_bytes not in (None, attempt["written_bytes"]):
                raise OSError(
                    f"got {attempt['written_bytes']} of {expected_bytes} announced bytes"
                )
            # The Parquet footer is at the end of the file, so a truncated file fails here.
            attempt["declared_rows"] = pq.read_metadata(
                temp_path, filesystem=fs
            ).num_rows
        fs.move(temp_path, path)
        attempt["finished_at"] = _utc_now()
    except (OSError, HTTPException, pa.ArrowInvalid) as error:
        attempt.setdefault("http_status", getattr(error, "code", None))
        attempt["error_text"] = str(error)
        with suppress(FileNotFoundError):
            fs.delete_file(temp_path)
    return attempt


@contextmanager
def _open_source(file: dict) -> Iterator[tuple[BinaryIO, int, int | None]]:
    """Yield a source file's byte stream, HTTP status and expected size. Non-HTTP sources report 200."""
    url = file["url"]
    if "content" in file:
        if file["content"] is None:
            raise FileNotFoundError(f"the source has no file at {url}")
        yield io.BytesIO(file["content"]), 200, file.get("expected_bytes")
    elif url.startswith(("http:", "https:", "file:")):
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            content_length = response.headers["Content-Length"]
            yield response, response.status or 200, (
                int(content_length) if content_length else None
            )
    else:
        fs, path = _open(url)
        with fs.open_input_file(path) as source:
            yield source, 200, source.size()


def _open(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(location, safe="/:=@")))


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)

"""Test helpers for building small DataFrames of synthetic trips and inspecting stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake import schemas
from farelake.sources.storage import Ledger, StoragePath
from farelake.sources.tables import Table

DELIVERY_SCHEMA = StructType([*schemas.SOURCE, *schemas.ORIGIN])

# Fault injection points for overwriting an existing table, in order: (class, method, call number).
REPLACEMENT_STEPS = [
    (Ledger, "record", 1),
    (Table, "_overwrite", 1),
    (Ledger, "record", 2),
    (Ledger, "record", 3),
    (StoragePath, "commit_output", 1),
    (Ledger, "record", 4),
]


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def trip(
    pickup: str | datetime | None = "2023-01-10 08:00", minutes: float = 10, **values
) -> dict:
    """Build a valid trip whose file month matches its pickup month, with ``values`` as overrides.

    The result can be used as a bronze row, a landing row or a correction.
    """
    pickup_time = at(pickup) if isinstance(pickup, str) else pickup
    month = values.pop("filed", pickup_time.month if pickup_time else 1)
    path = values.pop("file", f"file-{month}")
    return {
        "VendorID": 1,
        schemas.PICKUP: pickup_time,
        schemas.DROPOFF: pickup_time and pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "total_amount": 10.0,
        "trip_distance": 2.0,
        "PULocationID": 1,
        "DOLocationID": 2,
        "_source_file": path,
        "_ingestion_timestamp": at("2023-07-01"),
        "_year": 2023,
        "_month": month,
        "file_path": path,
        "file_year": 2023,
        "file_month": month,
        **values,
    }


def correction(
    correction_id: int, issued_at: str, pickup: str = "2023-01-10 08:00", **values
) -> dict:
    return trip(pickup, correction_id=correction_id, issued_at=at(issued_at), **values)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.BRONZE
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet_file(
    folder: Path, rows: Iterable[dict], schema: StructType = schemas.BRONZE
) -> None:
    """Atomically add a Parquet file to a folder, simulating a data provider or an upstream job."""
    temp_path = folder / ".draft"
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    temp_path.rename(folder / f"{uuid.uuid4().hex}.parquet")


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several, with nulls first."""
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def to_local_path(path: StoragePath) -> Path:
    return Path(urlparse(str(path)).path)


def list_data_files(table: Table, subfolder: str = "") -> set[str]:
    """Return the relative paths of a table's Parquet files. Rewritten files always get new names."""
    root = to_local_path(table.folder)
    return {
        str(path.relative_to(root)) for path in (root / subfolder).rglob("*.parquet")
    }


class SimulatedStop(Exception):
    """Raised to simulate the process being killed."""


def fail_on_nth_call(
    monkeypatch, target: object, name: str, call_number: int = 1
) -> None:
    """Patch a function to raise :class:`SimulatedStop` instead of running on call ``call_number``."""
    original = getattr(target, name)
    call_counter = iter(range(1, 1_000_000))

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedStop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)

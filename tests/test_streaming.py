"""Streaming queries produce the same tables regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from functools import cache, partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelake import Lakehouse, queries, schemas
from farelake.operators import joins
from farelake.queries import inputs
from farelake.sources import datasets
from farelake.sources.tables import Table
from farelake.streaming import audit, demand, layers
from tests import awkward
from tests.builders import (
    at,
    correction,
    list_data_files,
    write_parquet_file,
    fail_on_nth_call,
    trip,
    values,
)

STREAMING_QUERIES = {
    name: query
    for name, query in queries.get_queries().items()
    if name.startswith("stream_")
}


@pytest.fixture
def deliver_half(tmp_path) -> Callable[[int], str]:
    """Write the first or second half of a random split of each edge-case table to a data directory."""
    tables = awkward.generate_tables()
    pq.write_table(tables.pop("taxi_zones"), tmp_path / "taxi_zones.parquet")

    def write_half(half: int) -> str:
        for name, table in tables.items():
            row_indices = random.Random(name).sample(range(len(table)), len(table))
            table_dir = tmp_path / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                table.take(row_indices[half::2]), table_dir / f"part-{half}.parquet"
            )
        return str(tmp_path)

    return write_half


@pytest.fixture
def one_lake(awkward_dir, monkeypatch) -> None:
    """Make successive runs of a query use the same lakehouse, as a restarted job would."""
    get_lake = cache(partial(inputs.lake_with_silver, data_dir=awkward_dir))
    monkeypatch.setattr(Lakehouse, "sandbox", cache(Lakehouse.sandbox))
    monkeypatch.setattr(
        inputs,
        "lake_with_silver",
        lambda spark, _, **options: get_lake(spark, **options),
    )


def test_running_stream_updates_gold_after_each_batch(spark, lake, tmp_path):
    stream_df = datasets.read_file_stream(spark, str(tmp_path), schemas.BRONZE)
    query = layers.bronze_to_gold(lake, stream_df, every="100 milliseconds")
    batches = [
        ([trip(), trip("2031-01-01")], [(10.0, 1)]),
        ([trip(filed=6), trip(filed=6, total_amount=20.0)], [(15.0, 2)]),
    ]
    try:
        for rows, expected in batches:
            write_parquet_file(tmp_path, rows)
            query.processAllAvailable()
            assert (
                values(lake.monthly_amount.read(), "media_total_amount", "qtd_corridas")
                == expected
            )
    finally:
        query.stop()


def test_backlog_is_processed_in_size_limited_batches(spark, lake, tmp_path):
    for amount in (10.0, 20.0):
        write_parquet_file(tmp_path, [trip(), trip(total_amount=amount)])
    stream_df = datasets.read_file_stream(
        spark, str(tmp_path), schemas.BRONZE, batch_bytes=1
    )
    query = layers.bronze_to_silver(lake, stream_df)
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert values(lake.silver.read(), "total_amount") == [10.0, 20.0]


@pytest.fixture
def audit_batch(spark, lake, tmp_path) -> Callable[[list[dict], list[dict]], int]:
    """Audit records and corrections as one micro-batch and return the number of input rows read."""

    def run_batch(records: list[dict], corrections: list[dict]) -> int:
        sources = [
            ("records", records, schemas.BRONZE),
            ("messages", corrections, schemas.CORRECTIONS),
        ]
        streams = []
        for name, rows, schema in sources:
            (tmp_path / name).mkdir(exist_ok=True)
            write_parquet_file(tmp_path / name, rows, schema)
            streams.append(
                datasets.read_file_stream(spark, str(tmp_path / name), schema)
            )
        query = audit.pair_corrections(lake, *streams)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    return run_batch


def read_audit_pairs(lake) -> list[tuple]:
    return values(
        lake.table("silver", audit.PAIRS_TABLE).read(), "correction_id", "old_amount"
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_audit_joins_in_either_arrival_order_with_few_scans_per_batch(
    lake, audit_batch, monkeypatch, written_plans, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    null_key_trip = trip(VendorID=None, total_amount=None)
    early = correction(2, "2023-03-01", "2023-02-05")
    records = [null_key_trip, null_key_trip, trip("2009-01-01")]
    corrections = [correction(1, "2023-03-01", VendorID=None), early, early]
    first_batch_passes = audit_batch(records, corrections) / len(records + corrections)
    assert read_audit_pairs(lake) == [(1, None)]
    scans = re.findall(r"\(\d+\) Scan parquet \S+audit_records", "".join(written_plans))

    records = [null_key_trip, trip("2023-02-05", total_amount=20.0)]
    corrections = [early, correction(3, "2009-01-02", "2009-01-01")]
    second_batch_passes = audit_batch(records, corrections) / len(records + corrections)
    assert read_audit_pairs(lake) == [(1, None), (2, 20.0), (3, 10.0)]
    assert (first_batch_passes, len(scans), second_batch_passes) == (2, 1, 4)


def test_audit_writes_each_pair_exactly_once_after_first_batch_failure(
    lake, audit_batch, monkeypatch
):
    fail_on_nth_call(monkeypatch, Table, "append", 2)
    with pytest.raises(StreamingQueryException, match="SimulatedStop"):
        audit_batch([trip(), trip(None)], [correction(1, "2023-03-01")])

    audit_batch([], [])
    assert read_audit_pairs(lake) == [(1, 10.0)]


def test_late_trip_merges_two_sessions(spark, lake, tmp_path):
    def update_sessions(*pickups: str) -> list[tuple]:
        write_parquet_file(tmp_path, map(trip, pickups))
        stream_df = datasets.read_file_stream(spark, str(tmp_path), schemas.BRONZE)
        demand.sessionize_pickups(lake, stream_df).awaitTermination()
        return values(
            lake.table("gold", demand.SESSIONS_TABLE).read(), "first_pickup", "trips"
        )

    first_pickup = "2023-01-31 23:50"
    last_pickup = "2023-02-01 00:10"
    assert update_sessions(first_pickup, last_pickup) == [
        (at(first_pickup), 1),
        (at(last_pickup), 1),
    ]
    assert update_sessions("2023-02-01 00:00") == [(at(first_pickup), 3)]

    january_files = list_data_files(lake.table("gold", demand.SESSIONS_TABLE))
    assert update_sessions("2023-03-01 00:00") == [
        (at(first_pickup), 3),
        (at("2023-03-01"), 1),
    ]
    assert january_files < list_data_files(lake.table("gold", demand.SESSIONS_TABLE))

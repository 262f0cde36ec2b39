"""Tests for table catalog registration, schema evolution and recovery from interrupted writes."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from farelake import Month
from farelake.operators.frames import literal_frame
from farelake.schemas import TRIP_MONTH
from farelake.sources import scratch
from farelake.sources.storage import Ledger, StoragePath
from farelake.sources.tables import StreamBatch, Table
from tests.builders import (
    REPLACEMENT_STEPS,
    SimulatedStop,
    list_data_files,
    to_local_path,
    fail_on_nth_call,
    values,
)


@pytest.fixture
def table(lake) -> Table:
    return lake.table("silver", "example", TRIP_MONTH)


def rows(spark, *monthly_counts: tuple[int, int]):
    records = [(2023, month, trip_count) for month, trip_count in monthly_counts]
    return literal_frame(spark, records, "trip_year INT, trip_month INT, trips BIGINT")


def read_trip_counts(table: Table) -> list[tuple[int, int]]:
    return values(table.read(), "trip_month", "trips")


def simulate_restart(table: Table) -> Table:
    """Drop the catalog entry and reopen the table, as a new process with an empty catalog would."""
    table.spark.sql(f"DROP TABLE IF EXISTS {table.name}")
    return Table(table.spark, *table.name.split("."), location=str(table.folder))


def test_reading_unpublished_table_raises(table):
    assert not table.exists()
    with pytest.raises(LookupError, match="has not been published"):
        table.read()


@pytest.mark.parametrize("managed", [False, True])
def test_replace_overwrites_all_data_and_schema(spark, lake, configure, managed):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = lake.table("silver", "example", TRIP_MONTH, managed=managed)
    table.replace(rows(spark, (1, 10), (2, 20)).selectExpr("*", "1 AS old"))
    table.replace(rows(spark, (2, 21)))

    assert spark.sql(f"SELECT * FROM {table.name}").collect() == [(21, 2023, 2)]
    assert spark.catalog.getTable(table.name).tableType == (
        "MANAGED" if managed else "EXTERNAL"
    )
    assert all(column.description for column in spark.catalog.listColumns(table.name))


def test_failed_replace_preserves_previous_version(spark, table):
    table.replace(rows(spark, (1, 10)))
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        table.replace(
            table.read().filter("assert_true(trips < 0, 'made-up failure') IS NULL")
        )
    assert (
        read_trip_counts(table)
        == read_trip_counts(simulate_restart(table))
        == [(1, 10)]
    )


@pytest.mark.parametrize(("owner", "step", "call"), REPLACEMENT_STEPS)
def test_interrupted_replace_is_atomic(spark, table, monkeypatch, owner, step, call):
    old, new = [(1, 10)], [(2, 20), (10, 100)]
    table.replace(rows(spark, *old))
    fail_on_nth_call(monkeypatch, owner, step, call)
    with pytest.raises(SimulatedStop):
        table.replace(rows(spark, *new))
    assert read_trip_counts(simulate_restart(table)) == (
        old if (step, call) == ("record", 1) else new
    )

    table.replace(rows(spark, *new))
    assert read_trip_counts(table) == new
    assert table.months() == [Month(2023, 2), Month(2023, 10)]


def test_partitions_and_column_comments_survive_restart(spark, table):
    table.replace(rows(spark, (1, 10), (2, 20)))
    assert read_trip_counts(simulate_restart(table)) == [(1, 10), (2, 20)]
    columns = spark.catalog.listColumns(table.name)
    assert [column.name for column in columns if column.isPartition] == list(TRIP_MONTH)
    assert all(column.description for column in columns)


def test_append_adds_column_without_rewriting_existing_files(spark, table):
    table.replace(rows(spark, (1, 10)))
    old_files = list_data_files(table)
    table.append(rows(spark, (1, 0)).selectExpr("2.5D AS revenue", *TRIP_MONTH))

    assert old_files < list_data_files(table)
    assert values(simulate_restart(table).read(), "trips", "revenue") == [
        (None, 2.5),
        (10, None),
    ]


def test_append_rejects_column_type_change(spark, table):
    table.replace(rows(spark, (1, 10)))
    with pytest.raises(
        TypeError, match="trips is stored as bigint but arrives as string"
    ):
        table.append(rows(spark, (1, 0)).selectExpr("'many' AS trips", *TRIP_MONTH))


def test_append_is_idempotent_for_replayed_batches(spark, table):
    for query_id, batch_id in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 1)]:
        table.append(rows(spark, (1, batch_id)), StreamBatch(query_id, batch_id))
    assert read_trip_counts(table) == [(1, 0), (1, 0), (1, 1)]


def test_append_rejects_location_with_untracked_files(spark, table):
    rows(spark, (1, 10)).write.parquet(str(table.folder))
    with pytest.raises(FileExistsError):
        table.append(rows(spark, (1, 11)))


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_months_overwrites_only_target_partitions_and_drops_empty_ones(
    spark, table, configure, mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": mode})
    table.replace(rows(spark, (1, 10), (2, 20), (3, 30)))
    march_files = list_data_files(table, "trip_year=2023/trip_month=3")
    updated_df = (
        table.read()
        .filter("trip_month != 2")
        .selectExpr(*TRIP_MONTH, "trips + 1 AS trips")
    )
    table.replace_months(updated_df, [Month(2023, 1), Month(2023, 2)])

    assert (
        read_trip_counts(table)
        == read_trip_counts(simulate_restart(table))
        == [(1, 11), (3, 30)]
    )
    assert list_data_files(table, "trip_year=2023/trip_month=3") == march_files
    assert not (to_local_path(table.folder) / "trip_year=2023/trip_month=2").exists()


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (Ledger, "record", 1),
        (StoragePath, "rename", 2),
        (StoragePath, "rename", 3),
        (Ledger, "record", 2),
    ],
)
def test_interrupted_replace_months_is_atomic(
    spark, table, monkeypatch, owner, step, call
):
    old = [(1, 10), (2, 20), (3, 30), (4, 40)]
    new = [(1, 11), (3, 31), (4, 40)]
    table.replace(rows(spark, *old))
    fail_on_nth_call(monkeypatch, owner, step, call)
    with pytest.raises(SimulatedStop):
        table.replace_months(
            rows(spark, *new), [Month(2023, month) for month in (1, 2, 3)]
        )

    was_committed = (step, call) != ("record", 1)
    assert read_trip_counts(simulate_restart(table)) == (new if was_committed else old)


def test_register_skips_table_with_pending_write_and_leaves_files_intact(
    spark, lake, table, monkeypatch
):
    table.replace(rows(spark, (1, 10)))
    assert lake.register() == [table.name]
    fail_on_nth_call(monkeypatch, Table, "_finish")
    with pytest.raises(SimulatedStop):
        table.replace_months(rows(spark, (1, 11)), [Month(2023, 1)])

    files_before = list_data_files(table)
    assert lake.register() == []
    assert list_data_files(table) == files_before


def test_snapshot_series_retains_only_latest_snapshot(spark):
    series = scratch.SnapshotSeries()
    first_df = series.store(spark.range(2))
    data_file = StoragePath(spark, first_df.inputFiles()[0])
    assert values(series.store(first_df.selectExpr("id + 1 AS id")), "id") == [1, 2]
    assert not data_file.exists()


def test_temporary_snapshot_uses_shared_checkpoint_dir(spark):
    with scratch.temporary_snapshot(spark.range(3)) as snapshot_df:
        data_file = StoragePath(spark, snapshot_df.inputFiles()[0])
        assert spark.conf.get("spark.checkpoint.dir") in str(data_file)
        assert values(snapshot_df, "id") == [0, 1, 2]
    assert not data_file.exists()

"""Tests for the silver and gold maintenance jobs: which partitions they rewrite and failure recovery."""

from __future__ import annotations

import os
from contextlib import nullcontext
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from farelake import Lakehouse, Month, period
from farelake.operators import joins
from farelake.operators.cleaning import apply_cleaning_rules
from farelake.operators.corrections import filter_valid_corrections
from farelake.plans import (
    gates,
    gold,
    landing,
    pipeline,
    reissue,
    repair,
    silver,
    totals,
)
from farelake.queries import layers, maintenance
from farelake.schemas import CORRECTIONS, DELIVERY_MONTH, PICKUP, REQUIRED
from farelake.sources.landing import LandingZone
from farelake.sources.storage import StoragePath
from tests import compare
from tests.builders import (
    DELIVERY_SCHEMA,
    REPLACEMENT_STEPS,
    SimulatedStop,
    correction,
    list_data_files,
    make_df,
    to_local_path,
    fail_on_nth_call,
    trip,
    values,
)


def build_layers(spark, lake, rows: list[dict]) -> None:
    lake.bronze.replace(make_df(spark, rows))
    silver.publish(lake, lake.bronze.read())
    gold.publish(lake)


def add(spark, lake, *rows: dict) -> list[Month]:
    return silver.add_trips(
        lake, apply_cleaning_rules(make_df(spark, rows), lake.period)
    )


def read_silver_amounts(lake) -> list[tuple[int, float]]:
    return values(lake.silver.read(), "trip_month", "total_amount")


def read_monthly_means(lake) -> list[tuple[int, float]]:
    return values(lake.monthly_amount.read(), "trip_month", "media_total_amount")


def test_rerun_reuses_bronze_after_failure_and_rebuilds_after_success(
    spark, lake, monkeypatch
):
    landing.fill(
        lake,
        [make_df(spark, [trip(), trip(), trip("2023-05-03 07:00")], DELIVERY_SCHEMA)],
    )
    # Fail after silver is written but before the run marks it as complete.
    fail_on_nth_call(monkeypatch, silver, "rows_per_month")
    with pytest.raises(SimulatedStop):
        pipeline.run_layers(lake)
    bronze_files = list_data_files(lake.bronze)

    assert pipeline.run_layers(lake) == ["silver", "gold"]
    assert list_data_files(lake.bronze) == bronze_files
    expected_counts = {
        "landing": 3,
        "bronze": 3,
        "silver": 2,
        "gold_month": 2,
        "gold_hour": 1,
    }
    assert dict(pipeline.layer_counts(lake).collect()) == expected_counts

    assert pipeline.run_layers(lake) == ["bronze", "silver", "gold"]
    assert dict(pipeline.layer_counts(lake).collect()) == expected_counts


def test_full_build_reports_row_counts(spark, lake):
    report = silver.build(
        lake,
        make_df(spark, [trip(), trip(), trip(total_amount=-1.0), trip("2023-02-01")]),
    )
    assert (report.rows_before, report.rows_after, report.rows_removed) == (4, 2, 2)
    assert report.rows_per_month == {Month(2023, 1): 1, Month(2023, 2): 1}


@pytest.mark.parametrize(("resumed", "recounts"), [(False, 0), (True, 1)])
def test_silver_recounts_bronze_only_on_resumed_run(
    spark, lake, caplog, resumed, recounts
):
    delivery = make_df(
        spark,
        [trip(VendorID=None), trip(VendorID=None), trip(None, filed=2)],
        DELIVERY_SCHEMA,
    )
    landing.fill(lake, [delivery])
    if resumed:
        pipeline.run_layers(lake, through="bronze")
    caplog.set_level("INFO", silver.__name__)
    with patch.object(
        type(delivery), "count", autospec=True, side_effect=type(delivery).count
    ) as count_spy:
        pipeline.run_layers(lake, through="silver")

    assert "3 rows before cleaning, 1 after, 2 removed" in caplog.text
    assert count_spy.call_count == recounts


def test_monthly_run_scans_only_its_own_bronze_partition(spark, lake):
    landing.fill(
        lake,
        [make_df(spark, [trip(), trip("2023-02-05", VendorID=None)], DELIVERY_SCHEMA)],
    )
    pipeline.run_layers(lake, through="silver")
    late_df = make_df(
        spark,
        [trip("2023-02-05", VendorID=None), trip("2023-02-06", total_amount=20.0)],
        DELIVERY_SCHEMA,
    )
    lake.landing.write(late_df, [Month(2023, 2)], overwrite=False)
    # Corrupt the January file so that any attempt to read it fails.
    (january_file,) = (to_local_path(lake.bronze.folder) / "_year=2023/_month=1").glob(
        "*.parquet"
    )
    january_file.write_bytes(bytes(january_file.stat().st_size))

    pipeline.run_month(lake, Month(2023, 2))
    assert values(lake.bronze.read().filter("_month = 2"), "total_amount") == [
        10.0,
        10.0,
        20.0,
    ]
    assert read_silver_amounts(lake) == [(1, 10.0), (2, 10.0), (2, 20.0)]


def test_reissue_scans_for_file_months_once(spark, lake):
    build_layers(spark, lake, [trip(), trip("2023-02-05")])
    reissued_rows = [*[trip(VendorID=None, total_amount=12.0)] * 2, trip(None, filed=2)]
    with patch.object(
        period, "rows_per_month", wraps=period.rows_per_month
    ) as scan_spy:
        reissue.apply(lake, make_df(spark, reissued_rows, DELIVERY_SCHEMA))

    assert read_silver_amounts(lake) == read_monthly_means(lake) == [(1, 12.0)]
    assert values(lake.bronze.read(), "_month") == [1, 1, 2]
    assert [call.args[1] for call in scan_spy.call_args_list].count(DELIVERY_MONTH) == 1


def test_reissue_failing_before_landing_preserves_existing_rows(
    spark, lake, monkeypatch
):
    build_layers(spark, lake, [trip(), trip("2023-02-05")])
    fail_on_nth_call(monkeypatch, LandingZone, "supersede")
    with pytest.raises(SimulatedStop):
        reissue.apply(lake, make_df(spark, [trip(total_amount=11.0)], DELIVERY_SCHEMA))

    reissue.apply(
        lake, make_df(spark, [trip("2023-02-05", total_amount=12.0)], DELIVERY_SCHEMA)
    )
    assert (
        read_silver_amounts(lake)
        == values(lake.bronze.read(), "_month", "total_amount")
        == [(1, 10.0), (2, 12.0)]
    )


def test_file_month_run_updates_affected_months_and_is_idempotent(spark, lake):
    late_trip = trip(filed=3, total_amount=20.0)
    duplicate = trip(filed=3)
    bronze = make_df(
        spark,
        [trip(), trip("2023-02-05", filed=1), late_trip, duplicate, trip("2023-03-05")],
    )
    pipeline.run_file_month(lake, bronze, Month(2023, 1))
    february_files = list_data_files(lake.silver, "trip_year=2023/trip_month=2")

    report = pipeline.run_file_month(lake, bronze, Month(2023, 3))
    assert values(report, "trip_month", "added", "qtd_corridas") == [
        (1, 1, 2),
        (2, 0, 1),
        (3, 1, 1),
    ]
    assert list_data_files(lake.silver, "trip_year=2023/trip_month=2") == february_files

    silver_files = list_data_files(lake.silver)
    assert values(pipeline.run_file_month(lake, bronze, Month(2023, 3)), "added") == [
        0,
        0,
        0,
    ]
    assert list_data_files(lake.silver) == silver_files
    assert read_monthly_means(lake) == [(1, 15.0), (2, 10.0), (3, 10.0)]


def test_monthly_report_does_not_read_unaffected_partitions(spark, lake):
    bronze = make_df(spark, [trip(), trip("2023-02-05")])
    pipeline.run_file_month(lake, bronze, Month(2023, 1))
    # Corrupt the January file, preserving its size and mtime, so that any attempt to open it fails.
    (january_file,) = to_local_path(lake.silver.folder).rglob("*.parquet")
    original_stat = january_file.stat()
    january_file.write_bytes(bytes(original_stat.st_size))
    os.utime(january_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    report = pipeline.run_file_month(lake, bronze, Month(2023, 2))
    assert values(report, "trip_month", "added", "qtd_corridas") == [
        (1, 0, 1),
        (2, 1, 1),
    ]


@pytest.mark.parametrize("weekly", [False, True])
def test_monthly_run_reports_only_its_own_inserts_as_added(spark, monkeypatch, weekly):
    def run_month(month: int) -> list[tuple]:
        return values(
            pipeline.run_file_month(lake, bronze, Month(2023, month)),
            "added",
            "qtd_corridas",
        )

    lake = Lakehouse.sandbox(spark, weekly_silver=weekly)
    late_trips = [
        trip(f"2023-01-{day:02d}", VendorID=None, filed=2) for day in (3, 10, 20, 20)
    ]
    bronze = make_df(spark, [trip(None), *late_trips])
    assert run_month(1) == []
    fail_on_nth_call(monkeypatch, StoragePath, "commit_output")
    with pytest.raises(SimulatedStop):
        add(spark, lake, late_trips[0])

    assert run_month(2) == [(2, 3)]


def test_totals_count_each_file_once_when_mtimes_are_equal(spark, lake):
    add(spark, lake, trip())
    totals.get_hourly_totals(lake)
    add(spark, lake, trip(VendorID=None))
    for file in to_local_path(lake.silver.folder).rglob("*.parquet"):
        os.utime(file, (1_700_000_000, 1_700_000_000))
    assert values(totals.get_hourly_totals(lake), "trips", "revenue") == [(2, 20.0)]


@pytest.mark.parametrize("limit", [0, 2, 1000])
def test_inserted_trips_do_not_depend_on_broadcast_limit(
    spark, lake, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    existing_trips = [
        trip(VendorID=None, total_amount=0.0),
        trip("2023-02-05", VendorID=None),
    ]
    add(spark, lake, *existing_trips)
    add(
        spark,
        lake,
        *existing_trips,
        trip(VendorID=None, total_amount=-0.0),
        trip(),
        trip(),
    )
    assert read_silver_amounts(lake) == [(1, 0.0), (1, 10.0), (2, 10.0)]


def test_incremental_insert_pushes_down_date_range_and_prefilters_before_shuffle(
    spark, lake, configure, monkeypatch, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    add(spark, lake, *(trip(f"2023-01-{day:02d} 08:00") for day in range(1, 32)))
    add(spark, lake, trip("2023-01-10 08:00"), trip("2023-01-11 09:00"))

    assert lake.silver.read().count() == 32
    plan = written_plans[-1]
    assert f"GreaterThanOrEqual({PICKUP},2023-01-10T00:00)" in plan
    assert f"LessThan({PICKUP},2023-01-12T00:00)" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_totals_reflect_silver_changes_without_rereading_files(spark, lake):
    def get_revenue() -> list[tuple]:
        return values(totals.get_hourly_totals(lake), "trip_month", "trips", "revenue")

    add(spark, lake, trip(), trip("2023-02-05 08:00"))
    assert get_revenue() == [(1, 1, 10.0), (2, 1, 10.0)]
    corrections = make_df(
        spark, [correction(1, "2023-03-01", total_amount=30.0)], CORRECTIONS
    )
    silver.merge_corrections(lake, filter_valid_corrections(corrections, lake.period))
    add(spark, lake, trip(VendorID=2))

    # Corrupt the February file, preserving its size and mtime, so that any attempt to reread it fails.
    (february_file,) = (
        to_local_path(lake.silver.folder) / "trip_year=2023/trip_month=2"
    ).glob("*.parquet")
    original_stat = february_file.stat()
    february_file.write_bytes(bytes(original_stat.st_size))
    os.utime(february_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert get_revenue() == get_revenue() == [(1, 2, 40.0), (2, 1, 10.0)]


@pytest.mark.parametrize(("owner", "step", "call"), REPLACEMENT_STEPS[1:4])
def test_monthly_run_recovers_all_months_after_interrupted_republish(
    spark, lake, monkeypatch, owner, step, call
):
    bronze = make_df(spark, [trip(), trip("2023-02-05"), trip("2023-03-05")])
    silver.publish(lake, bronze)
    fail_on_nth_call(monkeypatch, owner, step, call)
    with pytest.raises(SimulatedStop):
        silver.publish(lake, bronze)

    pipeline.run_file_month(lake, bronze, Month(2023, 3))
    assert (
        read_silver_amounts(lake)
        == read_monthly_means(lake)
        == [(1, 10.0), (2, 10.0), (3, 10.0)]
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_routine_runs_preserve_reissues_and_corrections(
    spark, lake, monkeypatch, stopped
):
    landing.fill(lake, [make_df(spark, [trip(), trip("2023-03-05")], DELIVERY_SCHEMA)])
    pipeline.run_layers(lake)
    if stopped:
        fail_on_nth_call(monkeypatch, silver, "reprocess")
    with pytest.raises(SimulatedStop) if stopped else nullcontext():
        reissue.apply(
            lake,
            make_df(spark, [trip("2023-03-05", total_amount=12.0)], DELIVERY_SCHEMA),
        )
    pipeline.run_month(lake, Month(2023, 3))
    bronze_amounts = values(lake.bronze.read(), "_month", "total_amount")
    assert (
        read_silver_amounts(lake)
        == read_monthly_means(lake)
        == bronze_amounts
        == [(1, 10.0), (3, 12.0)]
    )

    pipeline.apply_corrections(
        lake,
        make_df(spark, [correction(1, "2023-03-01", total_amount=30.0)], CORRECTIONS),
    )
    pipeline.run_layers(lake)
    assert (
        read_silver_amounts(lake) == read_monthly_means(lake) == [(1, 30.0), (3, 12.0)]
    )
    (archived_file,) = (to_local_path(lake.landing.root) / "_superseded").rglob(
        "*.parquet"
    )
    assert pq.ParquetFile(archived_file).read()["total_amount"].to_pylist() == [10.0]


def test_landing_month_is_recovered_after_reissue_fails_mid_swap(
    spark, lake, monkeypatch
):
    landing.fill(lake, [make_df(spark, [trip()], DELIVERY_SCHEMA)])
    fail_on_nth_call(monkeypatch, StoragePath, "rename", 4)
    with pytest.raises(SimulatedStop):
        reissue.apply(lake, make_df(spark, [trip(total_amount=12.0)], DELIVERY_SCHEMA))
    assert not lake.landing.folder(Month(2023, 1)).exists()

    pipeline.run_layers(lake)
    assert read_silver_amounts(lake) == [(1, 12.0)]


def test_reopened_lakehouse_retains_managed_silver_and_strict_file_month(spark, lake):
    landing.fill(
        lake,
        [make_df(spark, [trip(), trip(filed=2, total_amount=20.0)], DELIVERY_SCHEMA)],
    )
    options = {"suffix": lake.suffix, "managed_silver": True, "strict_file_month": True}
    original = pipeline.run(spark, str(lake.root), 2023, [1, 2], **options)
    assert spark.catalog.getTable(original.silver.name).tableType == "MANAGED"

    reopened = Lakehouse(
        spark, str(lake.root), original.period, suffix=f"{lake.suffix}_later"
    )
    assert reopened.silver.name in reopened.register()
    pipeline.run_month(reopened, Month(2023, 2))
    assert read_silver_amounts(reopened) == [(1, 10.0)]
    pipeline.run_layers(reopened)
    assert read_silver_amounts(reopened) == [(1, 10.0)] and str(
        reopened.silver.folder
    ) == str(original.silver.folder)


def test_latest_correction_replaces_all_rows_for_its_key(spark, lake):
    same_key_trips = [trip(VendorID=None), trip(VendorID=None, total_amount=11.0)]
    build_layers(spark, lake, [*same_key_trips, trip("2023-02-05")])
    february_files = list_data_files(lake.silver, "trip_year=2023/trip_month=2")
    first_batch = [
        correction(2, "2023-03-02", VendorID=None, total_amount=30.0),
        correction(3, "2023-03-03", VendorID=None, total_amount=-1.0),
        correction(4, "2023-04-01", "2023-03-05", total_amount=7.0),
    ]
    pipeline.apply_corrections(lake, make_df(spark, first_batch, CORRECTIONS))
    assert (
        read_silver_amounts(lake)
        == read_monthly_means(lake)
        == [(1, 30.0), (2, 10.0), (3, 7.0)]
    )
    assert list_data_files(lake.silver, "trip_year=2023/trip_month=2") == february_files

    silver_files = list_data_files(lake.silver)
    stale_correction = correction(9, "2023-03-01", VendorID=None, total_amount=20.0)
    pipeline.apply_corrections(
        lake, make_df(spark, [*first_batch, stale_correction], CORRECTIONS)
    )
    add(spark, lake, trip(VendorID=None))
    assert list_data_files(lake.silver) == silver_files


def test_corrections_rewrite_only_affected_weekly_partitions(spark):
    lake = Lakehouse.sandbox(spark, weekly_silver=True)
    build_layers(spark, lake, [trip(f"2023-01-{day:02d} 08:00") for day in (7, 10, 31)])
    unaffected_files = {
        file for file in list_data_files(lake.silver) if "trip_week=2" not in file
    }

    reopened = Lakehouse(spark, str(lake.root), suffix=lake.suffix)
    corrections = make_df(
        spark, [correction(1, "2023-03-01", total_amount=40.0)], CORRECTIONS
    )
    pipeline.apply_corrections(reopened, corrections)
    assert len(unaffected_files) == 2 and unaffected_files < list_data_files(
        reopened.silver
    )
    assert read_monthly_means(reopened) == [(1, 20.0)]

    reissue.apply(reopened, make_df(spark, [trip("2023-01-20 08:00")], DELIVERY_SCHEMA))
    pipeline.run_month(reopened, Month(2023, 1))
    assert values(reopened.silver.read(), "trip_week", "total_amount") == [
        (2, 40.0),
        (3, 10.0),
    ]
    assert (
        read_monthly_means(reopened) == [(1, 25.0)] and silver.compact(reopened) == []
    )


def test_interrupted_merge_loses_no_rows(spark, lake, monkeypatch):
    build_layers(spark, lake, [trip(), trip(VendorID=2)])
    corrections = make_df(
        spark, [correction(1, "2023-03-01", total_amount=30.0)], CORRECTIONS
    )
    fail_on_nth_call(monkeypatch, StoragePath, "rename", 2)
    with pytest.raises(SimulatedStop):
        pipeline.apply_corrections(lake, corrections)

    pipeline.apply_corrections(lake, corrections)
    assert read_silver_amounts(lake) == [(1, 10.0), (1, 30.0)]
    assert read_monthly_means(lake) == [(1, 20.0)]


@pytest.mark.parametrize("stopped", [False, True])
def test_reissue_rewrites_only_affected_months(spark, lake, monkeypatch, stopped):
    duplicates = [trip("2023-02-05", filed=month) for month in (2, 3)]
    build_layers(
        spark,
        lake,
        [trip(), *duplicates, trip("2023-03-05"), trip("2023-05-05", filed=3)],
    )
    january_silver_files = list_data_files(lake.silver, "trip_year=2023/trip_month=1")
    february_bronze_files = list_data_files(lake.bronze, "_year=2023/_month=2")
    delivery = make_df(
        spark,
        [trip("2023-03-05", total_amount=12.0), trip("2023-04-05", filed=3)],
        DELIVERY_SCHEMA,
    )
    if stopped:
        fail_on_nth_call(monkeypatch, gold, "refresh")
        with pytest.raises(SimulatedStop):
            reissue.apply(lake, delivery)

    assert [month.month for month in reissue.apply(lake, delivery)] == [2, 3, 4, 5]
    assert (
        read_silver_amounts(lake)
        == read_monthly_means(lake)
        == [(1, 10.0), (2, 10.0), (3, 12.0), (4, 10.0)]
    )
    assert lake.hourly_passengers.read().isEmpty()
    assert (
        list_data_files(lake.silver, "trip_year=2023/trip_month=1")
        == january_silver_files
    )
    assert list_data_files(lake.bronze, "_year=2023/_month=2") == february_bronze_files


def test_reissue_outside_may_preserves_corrections_and_hourly_table(spark, lake):
    build_layers(spark, lake, [trip(), trip("2023-05-05")])
    hourly_files = list_data_files(lake.hourly_passengers)
    corrections = make_df(
        spark, [correction(1, "2023-03-01", total_amount=30.0)], CORRECTIONS
    )
    pipeline.apply_corrections(lake, corrections)

    reissue.apply(lake, make_df(spark, [trip(), trip(VendorID=2)], DELIVERY_SCHEMA))
    assert read_silver_amounts(lake) == [(1, 10.0), (1, 30.0), (5, 10.0)]
    assert list_data_files(lake.hourly_passengers) == hourly_files


def test_repair_detects_drift_per_layer_and_rewrites_only_stale_data(spark, lake):
    def collect_statuses(report) -> list[tuple]:
        return values(report, "trip_month", "silver_current", "gold_current")

    build_layers(
        spark,
        lake,
        [trip(), trip("2023-02-05"), trip("2023-04-05"), trip("2023-05-05")],
    )
    corrections = make_df(
        spark, [correction(1, "2023-06-01", total_amount=30.0)], CORRECTIONS
    )
    pipeline.apply_corrections(lake, corrections)
    # Update May's passenger count in silver only. The drift is visible only in the hourly gold table.
    silver_updates = make_df(
        spark,
        [correction(2, "2023-06-01", "2023-05-05", passenger_count=4.0)],
        CORRECTIONS,
    )
    silver.merge_corrections(
        lake, filter_valid_corrections(silver_updates, lake.period)
    )
    bronze = make_df(
        spark,
        [
            trip(),
            trip("2023-02-05", VendorID=None),
            trip("2023-03-05"),
            trip("2023-05-05"),
        ],
    )
    may_files = list_data_files(lake.silver, "trip_year=2023/trip_month=5")

    expected = [
        (1, True, True),
        (2, False, True),
        (3, False, False),
        (4, False, False),
        (5, True, False),
    ]
    assert collect_statuses(repair.mend(lake, bronze)) == expected
    assert collect_statuses(repair.check(lake, bronze)) == [
        (month, True, True) for month in (1, 2, 3, 5)
    ]
    assert read_monthly_means(lake) == [(1, 30.0), (2, 10.0), (3, 10.0), (5, 10.0)]
    assert list_data_files(lake.silver, "trip_year=2023/trip_month=5") == may_files


def test_compaction_merges_and_sorts_only_fragmented_months(spark, lake):
    add(spark, lake, trip("2023-01-20"), trip("2023-02-05"))
    add(spark, lake, trip("2023-01-25"), trip("2023-01-05"))
    rows_before = values(lake.silver.read(), *REQUIRED.names)

    assert silver.compact(lake) == [Month(2023, 1)]
    assert values(lake.silver.read(), *REQUIRED.names) == rows_before
    (file,) = list_data_files(lake.silver, "trip_year=2023/trip_month=1")
    pickups = (
        pq.ParquetFile(to_local_path(lake.silver.folder) / file)
        .read()[PICKUP]
        .to_pylist()
    )
    assert [pickup.day for pickup in pickups] == [5, 20, 25]
    assert silver.compact(lake) == []


def test_compaction_preserves_all_trips(spark, awkward_dir):
    report = maintenance.silver_compaction(spark, awkward_dir)
    expected = compare.query_duckdb(
        awkward_dir,
        "SELECT trip_month, count(*) FROM (FROM silver UNION FROM delivered_silver) GROUP BY 1 ORDER BY 1",
    )
    assert values(report, "trip_month", "qtd") == list(expected.itertuples(index=False))
    assert set(values(report, "files_after")) == {1}


@pytest.mark.parametrize("limit", [0, 1000])
def test_file_is_rejected_only_above_20_percent_invalid_rows(
    spark, lake, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)

    def make_rows(file_name: str, vendor_id: int, valid_count: int) -> list[dict]:
        valid_rows = [
            trip(file=file_name, VendorID=vendor_id, minutes=n)
            for n in range(valid_count)
        ]
        return [*valid_rows, trip(file=file_name, total_amount=None)]

    report = gates.publish_from_valid_files(
        lake, make_df(spark, make_rows("fifth", 1, 4) + make_rows("quarter", 2, 3))
    )
    assert values(report.read(), "_source_file", "held") == [
        ("fifth", False),
        ("quarter", True),
    ]
    assert values(lake.silver.read(), "VendorID") == [1] * 4


def test_quarantine_run_fails_reconciliation_on_missing_rows(spark, lake, monkeypatch):
    publish = silver.publish_counting_copies
    monkeypatch.setattr(
        silver,
        "publish_counting_copies",
        lambda lake, bronze: publish(lake, bronze.filter("VendorID = 1")),
    )
    with pytest.raises(
        gates.RowsUnaccountedError, match="bronze has 3 rows, but 1 are in silver"
    ):
        gates.publish_with_quarantine(
            lake, make_df(spark, [trip(), trip(VendorID=2), trip(minutes=-1)])
        )


def test_catalog_describes_all_silver_and_gold_columns(spark, awkward_dir):
    columns = layers.catalog_column_comments(spark, awkward_dir).collect()
    assert len(columns) == 15 and all(
        column.column_comment.strip() for column in columns
    )
    partition_columns = [
        (column.table_role, column.column_name)
        for column in columns
        if column.is_partition
    ]
    assert partition_columns == [("silver", "trip_year"), ("silver", "trip_month")]
    sources = {
        "silver": "silver",
        "gold_month": "monthly_gold",
        "gold_hour": "hourly_gold",
    }
    for role, source in sources.items():
        expected = len(compare.query_duckdb(awkward_dir, f"FROM {source}"))
        assert {
            column.table_rows for column in columns if column.table_role == role
        } == {expected}


@pytest.mark.parametrize(
    ("sorted_rows", "files", "tasks"), [(100, 1, 1), (10, 1, 8), (10, 2, 8)]
)
def test_compaction_limits_sort_size_and_uses_one_task_per_file(
    spark, lake, monkeypatch, written_plans, sorted_rows, files, tasks
):
    monkeypatch.setattr(silver, "MAX_SORTED_ROWS", sorted_rows)
    for hour in (13, 11, 14, 12):
        pickups = (
            f"2023-0{month}-{day:02d} {hour}:00"
            for month in (1, 2)
            for day in range(1, 21)
        )
        add(spark, lake, *map(trip, pickups))
    expected = values(lake.silver.read(), PICKUP)
    target_bytes = max(values(lake.silver.file_sizes(), "bytes")) // files + 1

    assert silver.compact(lake, target_bytes) == [Month(2023, 1), Month(2023, 2)]
    assert f", {tasks}), REPARTITION_BY_NUM" in "".join(written_plans) or tasks == 1
    paths = [
        to_local_path(lake.silver.folder) / file
        for file in sorted(list_data_files(lake.silver))
    ]
    assert len({path.name.split("-")[1] for path in paths}) == len(paths) == 2 * files
    assert [
        pickup
        for path in paths
        for pickup in pq.ParquetFile(path).read()[PICKUP].to_pylist()
    ] == expected

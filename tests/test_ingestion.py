"""Test ingestion from the source to the landing zone, and from the landing zone to bronze."""

from __future__ import annotations

from collections import defaultdict
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake import Month, schemas
from farelake.operators.conform import MissingColumnError
from farelake.operators.frames import literal_frame
from farelake.plans import bronze, fetch, landing
from farelake.quality import files
from farelake.queries import checks, crosscheck, layers
from farelake.schemas import DROPOFF, LOADED_AT, PICKUP
from farelake.sources.landing import MANIFEST_SCHEMA, LandingZone
from farelake.sources.storage import StoragePath
from farelake.streaming import layers as streaming_layers
from tests import compare
from tests.builders import (
    DELIVERY_SCHEMA,
    SimulatedStop,
    make_arrow_table,
    at,
    list_data_files,
    make_df,
    to_local_path,
    fail_on_nth_call,
    trip,
    values,
)

JANUARY, FEBRUARY = Month(2023, 1), Month(2023, 2)


def write_landing_file(lake, month: Month, name: str, **overrides) -> None:
    """Write a one-row Parquet file to a month's landing directory, omitting columns set to None."""
    defaults = {
        "VendorID": [1],
        "passenger_count": [1.0],
        "total_amount": [10.0],
        PICKUP: [at("2023-01-10 08:00")],
        DROPOFF: [at("2023-01-10 08:10")],
    }
    month_dir = to_local_path(lake.landing.folder(month))
    month_dir.mkdir(parents=True, exist_ok=True)
    table = pa.table(
        {
            key: value
            for key, value in (defaults | overrides).items()
            if value is not None
        }
    )
    pq.write_table(table, month_dir / f"{name}.parquet")


@pytest.mark.parametrize("scheme", ["file://", ""], ids=["by_url", "from_storage"])
def test_fetch_copies_complete_files_once_and_retries_failures(lake, tmp_path, scheme):
    for month in (1, 2):
        pq.write_table(
            make_arrow_table([trip()] * month, schemas.SOURCE),
            tmp_path / f"trips_2023-0{month}.parquet",
        )
    february_path = tmp_path / "trips_2023-02.parquet"
    valid_bytes = february_path.read_bytes()
    # Truncate the file to simulate a dropped connection.
    february_path.write_bytes(valid_bytes[:100])
    manifest_df = fetch.monthly_manifest(
        lake, f"{scheme}{tmp_path}" + "/trips_{year}-{month:02d}.parquet"
    )

    fetch_log = fetch.fetch(lake, manifest_df)
    incomplete_df = files.find_incomplete_fetches(fetch_log.read())
    assert values(incomplete_df, "file_month", "state") == [
        (2, "partial"),
        *((m, "absent") for m in (3, 4, 5)),
    ]
    assert not list(to_local_path(lake.landing.folder(FEBRUARY)).iterdir())

    february_path.write_bytes(valid_bytes)
    fetch.fetch(lake, manifest_df)
    assert values(fetch_log.read().filter("file_month < 3"), "file_month") == [1, 2, 2]
    assert [
        file.read_bytes()
        for file in to_local_path(lake.landing.folder(FEBRUARY)).iterdir()
    ] == [valid_bytes]

    bronze.load(lake)
    reconciled_df = files.reconcile_row_counts(lake.bronze.read(), fetch_log.read())
    assert values(reconciled_df, "status", "loaded_rows") == [
        *[("not_loaded", 0)] * 3,
        ("ok", 1),
        ("ok", 2),
    ]


def test_source_files_with_colliding_names_are_all_landed_and_logged(
    spark, lake, tmp_path
):
    names = ["a/trips.parquet", "b/trips.parquet", "b/Trips.parquet", "b/_trips [1].pq"]
    for row_count, name in enumerate(names, 1):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table([trip()] * row_count, schemas.SOURCE), tmp_path / name
        )
    entries = [((tmp_path / name).as_uri(), *JANUARY) for name in names]

    fetch_log = fetch.fetch(
        lake,
        literal_frame(
            spark, [*entries, entries[0], (entries[0][0], *FEBRUARY)], MANIFEST_SCHEMA
        ),
    )
    assert values(fetch_log.read(), "file_month", "declared_rows") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 1),
    ]
    assert bronze.load(lake) == {JANUARY: 10, FEBRUARY: 1}


def test_fetch_retries_each_file_until_complete_version_is_served(spark, test_data):
    versions_by_file = defaultdict(list)
    for version in pq.read_table(
        test_data / "sf0.01" / "source_files.parquet"
    ).to_pylist():
        versions_by_file[version["url"], version["file_month"]].append(version)
    last_run = max(
        version["from_run"]
        for versions in versions_by_file.values()
        for version in versions
    )

    def simulate_fetch(versions: list[dict]) -> tuple[int, int | None]:
        runs = range(min(version["from_run"] for version in versions), last_run + 1)
        for attempts, run in enumerate(runs, 1):
            latest_version = max(
                (v for v in versions if v["from_run"] <= run),
                key=itemgetter("from_run", "version_id"),
            )
            content = latest_version["content"] or b""
            if content.endswith(b"PAR1") and latest_version["expected_bytes"] in (
                None,
                len(content),
            ):
                return attempts, pq.read_metadata(pa.BufferReader(content)).num_rows
        return len(runs), None

    results = layers.landing_file_fetch(spark, str(test_data / "sf0.01")).collect()
    assert len(results) == len(versions_by_file)
    for row in results:
        attempts, row_count = simulate_fetch(versions_by_file[row.url, row.file_month])
        assert (row.attempts, row.status == "not_landed") == (
            attempts,
            row_count is None,
        )
        assert row.loaded_rows == (row_count if row.status == "sound" else 0)


def test_invalid_files_are_rejected_with_reason_without_affecting_valid_files(lake):
    write_landing_file(lake, JANUARY, "usual a")
    write_landing_file(lake, JANUARY, "usual b", VendorID=[2])
    write_landing_file(
        lake, JANUARY, "lower+case é", VendorID=None, vendorid=pa.array([3], pa.int32())
    )
    write_landing_file(
        lake, JANUARY, "lacking", total_amount=None, passenger_count=["1"]
    )
    write_landing_file(lake, FEBRUARY, "text", **{PICKUP: ["2023-02-01 08:00:00"]})
    month_dir = to_local_path(lake.landing.folder(JANUARY))
    valid_bytes = (month_dir / "usual a.parquet").read_bytes()
    # Deliberately corrupt files: empty, truncated, and overwritten pages with a valid footer.
    corrupt_files = {
        "empty": b"",
        "cut%20off": valid_bytes[:100],
        "holed": valid_bytes[:4] + bytes(80) + valid_bytes[84:],
    }
    for name, content in corrupt_files.items():
        (month_dir / f"{name}.parquet").write_bytes(content)
    contents_before = {file: file.read_bytes() for file in month_dir.iterdir()}

    assert bronze.load_valid_files(lake).count() == 8
    assert values(lake.bronze.read(), "VendorID") == [1, 2, 3]
    rejected = lake.table("bronze", bronze.REJECTED_FILES).read().collect()
    assert {Path(row.file_path).stem: row.status for row in rejected} == {
        **dict.fromkeys(["empty", "cut%20off", "holed"], "unreadable"),
        "lacking": "missing_column",
        "text": "wrong_type",
    }
    assert {file: file.read_bytes() for file in month_dir.iterdir()} == contents_before


def test_only_minority_schema_files_are_read_by_explicit_path(lake):
    for i in range(5):
        write_landing_file(lake, JANUARY, f"usual-{i}")
    write_landing_file(lake, JANUARY, "odd", passenger_count=[2])
    delivery_dfs = lake.landing.read([JANUARY])
    assert sorted(len(df.collect()) for df in delivery_dfs) == [1, 5]
    assert not any("usual-" in compare.get_query_plan(df) for df in delivery_dfs)


def test_landing_preserves_source_schema_and_skips_complete_months(spark, lake):
    delivery_df = make_df(spark, [trip(), trip("2023-07-01")], DELIVERY_SCHEMA)
    delivery_df = delivery_df.withColumnRenamed("airport_fee", "Airport_fee")
    assert list(landing.fill(lake, [delivery_df]).values()) == [
        "written",
        *["missing"] * 4,
    ]
    landed_files = sorted(to_local_path(lake.landing.root).rglob("*.parquet"))
    assert pq.read_schema(landed_files[0]).names == delivery_df.columns[:-3]

    assert landing.fill(lake, [delivery_df])[JANUARY] == "skipped"
    assert sorted(to_local_path(lake.landing.root).rglob("*.parquet")) == landed_files


def test_landing_preserves_timezone_aware_timestamps(spark, lake):
    landing.fill(
        lake,
        [
            make_df(spark, [trip()], DELIVERY_SCHEMA).withColumn(
                PICKUP, F.col(PICKUP).cast("timestamp")
            )
        ],
    )
    (file,) = to_local_path(lake.landing.root).rglob("*.parquet")
    assert pq.read_schema(file).field(PICKUP).type == pa.timestamp("us", "UTC")


def test_partially_written_month_is_rewritten_on_retry(spark, lake, monkeypatch):
    delivery_dfs = [
        make_df(spark, [trip(VendorID=vendor_id)], DELIVERY_SCHEMA)
        for vendor_id in (1, 2)
    ]
    fail_on_nth_call(monkeypatch, LandingZone, "write", 3)
    with pytest.raises(SimulatedStop):
        landing.fill(lake, delivery_dfs)
    assert lake.landing.rows(lake.period).count() == 1

    assert landing.fill(lake, delivery_dfs)[JANUARY] == "written"
    assert lake.landing.rows(lake.period).count() == 2


def test_mixed_schemas_in_one_directory_are_conformed_independently(lake, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    utc_pickup = pa.array([at("2023-01-10 08:00")], pa.timestamp("us", "UTC"))
    write_landing_file(lake, JANUARY, "a b", airport_fee=[1.25], **{"meter.id": [7]})
    write_landing_file(
        lake,
        JANUARY,
        "b[1]",
        VendorID=pa.array([2], pa.int32()),
        passenger_count=[3],
        Airport_fee=[2.5],
    )
    write_landing_file(
        lake,
        JANUARY,
        "c%20",
        VendorID=["3"],
        passenger_count=[" 2 "],
        **{PICKUP: utc_pickup},
    )
    write_landing_file(lake, FEBRUARY, "d", VendorID=[4], **{"meter.id": [7.5]})
    write_landing_file(lake, Month(2023, 6), "outside", VendorID=[5])

    assert bronze.load(lake) == {JANUARY: 3, FEBRUARY: 1}
    bronze_df = lake.bronze.read()
    assert values(
        bronze_df, "VendorID", "passenger_count", "airport_fee", "`meter.id`", "_month"
    ) == [
        (1, 1.0, 1.25, 7.0, 1),
        (2, 3.0, 2.5, None, 1),
        (3, 2.0, None, None, 1),
        (4, 1.0, None, 7.5, 2),
    ]
    assert set(values(bronze_df, PICKUP)) == {at("2023-01-10 08:00")}


def test_landing_stream_loads_each_new_file_exactly_once(lake):
    def run_stream() -> list[tuple]:
        wide_df = lake.landing.stream(schemas.SOURCE, "wide-*")
        narrow_df = lake.landing.stream(schemas.NARROW_LAYOUT, "narrow-*")
        streaming_layers.landing_to_bronze(
            lake, [wide_df, narrow_df]
        ).awaitTermination()
        return values(lake.bronze.read(), "_month", "airport_fee")

    write_landing_file(lake, JANUARY, "wide-1", airport_fee=[1.25])
    assert run_stream() == [(1, 1.25)]
    vendor_ids = pa.array([2], pa.int32())
    write_landing_file(
        lake,
        FEBRUARY,
        "narrow-1",
        VendorID=vendor_ids,
        passenger_count=[3],
        Airport_fee=[2.5],
    )
    assert run_stream() == run_stream() == [(1, 1.25), (2, 2.5)]


def test_missing_required_column_raises_and_leaves_bronze_unchanged(lake):
    write_landing_file(lake, JANUARY, "sound")
    bronze.load(lake)
    write_landing_file(lake, JANUARY, "unsound", total_amount=None)
    with pytest.raises(MissingColumnError, match="required column total_amount"):
        bronze.load(lake)
    assert lake.bronze.read().count() == 1


def test_bronze_contains_all_landed_rows_with_source_file_and_single_load_timestamp(
    spark, awkward_dir
):
    bronze_df = layers.landing_to_bronze(spark, awkward_dir)
    expected_sql = crosscheck.with_ctes(
        "SELECT * EXCLUDE (file_path) RENAME (file_year AS _year, file_month AS _month) FROM landed"
    )
    compare.assert_matches(
        bronze_df.drop("_source_file", LOADED_AT),
        compare.connect(awkward_dir),
        expected_sql,
    )
    assert bronze_df.select(LOADED_AT).dropna().distinct().count() == 1
    for path, month in set(values(bronze_df, "_source_file", "_month")):
        assert (
            f"/year=2023/month={month:02d}/" in path
            and StoragePath(spark, path).exists()
        )


def test_incremental_load_skips_loaded_files_and_preserves_existing_data_files(
    spark, lake
):
    bronze.load_new_files(lake, [make_df(spark, [trip(file="a")], DELIVERY_SCHEMA)])
    initial_files = list_data_files(lake.bronze)
    incremental_df = make_df(
        spark,
        [trip(file="a", VendorID=9), trip(file="A"), trip(file="A")],
        DELIVERY_SCHEMA,
    )
    for _ in range(2):
        bronze.load_new_files(lake, [incremental_df])
        assert values(lake.bronze.read(), "_source_file", "VendorID") == [
            ("A", 1),
            ("A", 1),
            ("a", 1),
        ]
    assert initial_files < list_data_files(lake.bronze)


def test_retry_after_interrupted_commit_loads_each_file_exactly_once(
    spark, lake, monkeypatch
):
    bronze.load_new_files(
        lake, [make_df(spark, [trip(), trip(filed=2)], DELIVERY_SCHEMA)]
    )
    delivery_df = make_df(
        spark, [trip(file="new"), trip(file="new", filed=2)], DELIVERY_SCHEMA
    )
    fail_on_nth_call(monkeypatch, StoragePath, "commit_output")
    with pytest.raises(SimulatedStop):
        bronze.load_new_files(lake, [delivery_df])

    bronze.load_new_files(lake, [delivery_df])
    assert values(lake.bronze.read().filter("_source_file = 'new'"), "_month") == [1, 2]


def test_schema_drift_report_classifies_every_drift_type(spark, awkward_dir):
    rows = checks.schema_drift_report(spark, awkward_dir).collect()
    report = {tuple(row[:2]): tuple(row[2:]) for row in rows}
    assert report["landing_wide", "vendorid"][:4] == (
        "VendorID",
        "BIGINT",
        "BIGINT",
        "same",
    )
    assert report["landing_narrow", "airport_fee"][:4] == (
        "Airport_fee",
        "DOUBLE",
        "DOUBLE",
        "respelled",
    )
    assert report["landing_text", "vendorid"][:4] == (
        "vendorid",
        "STRING",
        "BIGINT",
        "retyped",
    )
    assert report["landing_extended", PICKUP][:4] == (
        PICKUP,
        "TIMESTAMP",
        "TIMESTAMP_NTZ",
        "retyped",
    )
    assert report["landing_extended", "booking_fee"][:4] == (
        "booking_fee",
        "DOUBLE",
        None,
        "added",
    )
    assert report["landing_extended", "airport_fee"] == (
        None,
        None,
        "DOUBLE",
        "missing",
        0,
    )
    for (layout, _), (column_name, *_, non_null_count) in report.items():
        if column_name:
            assert non_null_count == len(
                pq.read_table(f"{awkward_dir}/{layout}.parquet")[
                    column_name
                ].drop_null()
            )

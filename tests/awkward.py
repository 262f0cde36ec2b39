"""Synthetic test input tables with a high rate of edge cases.

Values are sampled from short lists to force key collisions, timestamp ties and null comparisons.
The data covers fractional seconds, infinities, timestamps in DST gaps, a skewed trip key, mixed
schemas in one month partition, a month with no deliveries, and a reissue that empties a trip month.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelake import schemas
from farelake.schemas import DROPOFF, PICKUP
from tests.builders import DELIVERY_SCHEMA, make_arrow_table, at

NAN, INF = float("nan"), float("inf")

_BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "1969-12-31 23:59:55",
        "2022-12-31 23:59:50",
        "2023-01-01 00:00:00",
        "2023-01-31 23:59:55",
        "2023-02-14 11:09:57",
        "2023-03-12 01:59:55",
        "2023-03-12 02:30:00",
        "2023-03-26 02:30:00",
        "2023-05-01 00:00:00",
        "2023-05-17 18:00:00",
        "2023-05-31 23:59:50",
        "2031-01-01 00:00:00",
    )
]
_OFFSETS = [
    0,
    0,
    0.000001,
    2.5,
    4.999999,
    5,
    5.000001,
    10,
    15,
    600,
    600.000001,
    3600,
    7200,
    14401,
]
_DURATIONS = [
    -1,
    0,
    0.000001,
    59.9,
    60,
    600,
    600,
    603,
    605,
    611,
    3600,
    10800.5,
    86400,
    4e6,
]
_EDGE_CASE_PASSENGER_COUNTS = [None, 0.0, 0.99, -1.0, NAN, INF, 2.0**31, 2.0**31 - 0.5]
_TEXT_NUMBERS = [
    *(
        None,
        "",
        "  ",
        "1",
        " 2 ",
        "+3",
        "-0.5",
        "1.9",
        "007",
        "5.",
        ".5",
        "1e3",
        "NaN",
        "1,5",
        "3\n",
    ),
    *(
        "\t4",
        "３",
        "2147483647.9",
        "2147483648",
        "-2147483648.5",
        "0." + "9" * 30,
        "1" + "0" * 300,
    ),
]
_TEXT_TIMES = [
    *(
        None,
        "",
        "2023-03-12 02:30:00",
        " 2023-01-07T18:00:31 ",
        "2023-02-29 10:00:00",
        "2023-01-07",
    ),
    *(
        "2024-02-29 23:59:59",
        "2023-01-07 24:00:00",
        "2023-01-07 10:00:60",
        "2023-1-7 10:00:00",
    ),
    *(
        "2023-01-07 10:00:00.5",
        "2023-01-07 10:00:00Z",
        "2023-01-07 10:00:00\n",
        "0000-01-01 00:00:00",
    ),
]


def generate_tables(seed: int = 7) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    bronze = [_make_trip(rng, rng.choice([1, 2, 3, 5, 6])) for _ in range(1500)]
    bronze += [
        {**row, **_make_origin(rng, rng.choice([1, 3]))}
        for row in rng.sample(bronze, 200)
    ]
    bronze += [
        {**row, "total_amount": -row["total_amount"]}
        for row in bronze[:90]
        if row["total_amount"]
    ]
    hot_key_trip = _make_trip(rng, 2, at("2023-02-14 11:09:57"))
    hot_key_trip |= {
        DROPOFF: at("2023-02-14 11:30"),
        "VendorID": None,
        "passenger_count": 2.0,
    }
    bronze += [
        {**hot_key_trip, "total_amount": rng.choice([7.0, 8.5])} for _ in range(700)
    ]
    # The only April trips are in the March files, and the March reissue omits them.
    bronze += [_make_trip(rng, 3, at("2023-04-10 09:00")) for _ in range(20)]

    def make_delivery(months: list[int], num_rows: int) -> list[dict]:
        rows = [_make_trip(rng, rng.choice(months)) for _ in range(num_rows)]
        return rows + [
            {**row, **_make_origin(rng, rng.choice(months))}
            for row in rng.sample(bronze[:1500], 40)
        ]

    target_trips = rng.sample(bronze, 150) + [_make_trip(rng, 1) for _ in range(30)]
    corrections = [
        _make_correction(
            rng,
            correction_id,
            hot_key_trip if correction_id % 3 == 0 else rng.choice(target_trips),
        )
        for correction_id in rng.sample(range(10_000), 450)
    ]

    def make_fetch_attempts() -> list[dict]:
        return [
            _make_fetch_attempt(rng, attempt_id)
            for attempt_id in rng.sample(range(999), 150)
        ]

    return {
        "bronze_trips": make_arrow_table(bronze, schemas.BRONZE),
        "landing_wide": make_arrow_table(
            make_delivery([1, 2, 12], 150), DELIVERY_SCHEMA
        ),
        "landing_narrow": _to_narrow_layout(make_delivery([2, 3], 150)),
        "landing_extended": _to_extended_layout(rng, make_delivery([2, 5, 7], 150)),
        "landing_reissue": _to_narrow_layout(make_delivery([3, 8], 150)),
        "landing_text": _text(rng),
        "trip_corrections": make_arrow_table(
            corrections + corrections[:40], schemas.CORRECTIONS
        ),
        "fetch_attempts": make_arrow_table(
            make_fetch_attempts(), schemas.FETCH_ATTEMPTS
        ),
        "taxi_zones": make_arrow_table(
            (
                {"location_id": zone, "district": district, "zone_name": name}
                for zone, district, name in [
                    (1, "A", "x"),
                    (2, "A", "x"),
                    (3, None, None),
                    (4, "a ", "é"),
                ]
            ),
            schemas.ZONES,
        ),
        "source_files": _make_source_files(bronze[:20]),
    }


def write(folder: Path, tables_by_name: dict[str, pa.Table]) -> str:
    for name, table in tables_by_name.items():
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=400)
    return str(folder)


def _make_origin(rng: random.Random, month: int) -> dict:
    path = rng.choice(["a", "A", "b ", "c=d", "é"]) + f"/{month}"
    delay = timedelta(days=rng.choice([0, 28, 29, 120]), seconds=rng.randrange(2))
    loaded_at = at("2023-02-14 23:59:59") + delay
    return {
        **{
            "_source_file": path,
            "_ingestion_timestamp": loaded_at,
            "_year": 2023,
            "_month": month,
        },
        **{
            "file_path": rng.choice([path, path + "+"]),
            "file_year": 2023,
            "file_month": month,
        },
    }


def _make_trip(
    rng: random.Random, file_month: int, base_time: datetime | None = None
) -> dict:
    def sample(common_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.12 else common_values)

    pickup = (base_time or rng.choice(_BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(_OFFSETS)
    )
    dropoff = pickup + timedelta(seconds=rng.choice(_DURATIONS))
    edge_case_amounts = [
        None,
        -0.0,
        0.0,
        -4.0,
        4000.0,
        *{1: [NAN], 2: [INF, -INF]}.get(pickup.month, []),
    ]
    return {
        "VendorID": sample([1, 2], [None, 2**31, -(2**31)]),
        PICKUP: sample([pickup], [pickup, None]),
        DROPOFF: sample([dropoff], [dropoff, None]),
        "passenger_count": sample(
            [1.0, 1.9, 2.0, 4.0, 6.0], _EDGE_CASE_PASSENGER_COUNTS
        ),
        "trip_distance": sample([0.5, 2.0, 9.0], [None, 0.0, -1.0, NAN, INF, 9e4]),
        "RatecodeID": sample([1.0, 2.0], [None, 99.0]),
        "store_and_fwd_flag": sample(["N"], [None, "", "n", "N "]),
        "PULocationID": sample([1, 1, 2, 3], [None, 4, -7, 2**31 - 1]),
        "DOLocationID": sample([1, 2, 2, 4], [None, 3, 999]),
        "payment_type": sample([1, 1, 2], [None, 0]),
        **{
            charge: sample([0.0, 0.5, 2.0], [None, None, -0.0, -1.0, NAN, INF])
            for charge in schemas.CHARGE_COLUMNS
        },
        "total_amount": sample(
            [4.0, 4.0, 6.5, 7.25, round(rng.uniform(3, 9), 3)], edge_case_amounts
        ),
        **_make_origin(rng, file_month),
    }


def _to_narrow_layout(rows: list[dict]) -> pa.Table:
    """Convert rows to the schema with narrower numeric types and a capitalised ``Airport_fee``."""

    def to_int_or_none(value: float | None) -> int | None:
        return int(value) if value is not None and abs(value) < 2**31 else None

    column_types = {
        "VendorID": pa.int32(),
        "PULocationID": pa.int32(),
        "DOLocationID": pa.int32(),
    }
    column_types |= {"passenger_count": pa.int64(), "RatecodeID": pa.int64()}
    table = make_arrow_table(rows, DELIVERY_SCHEMA).rename_columns(
        {"airport_fee": "Airport_fee"}
    )
    for name, data_type in column_types.items():
        column = pa.array([to_int_or_none(row[name]) for row in rows], data_type)
        table = table.set_column(table.column_names.index(name), name, column)
    return table


def _to_extended_layout(rng: random.Random, rows: list[dict]) -> pa.Table:
    """Convert rows to the schema with timezone-aware timestamps, a booking fee and no airport fee."""
    table = _to_narrow_layout(rows).drop_columns("Airport_fee")
    utc_timestamp = pa.timestamp("us", "UTC")
    for name, data_type in {
        PICKUP: utc_timestamp,
        DROPOFF: utc_timestamp,
        "payment_type": pa.int32(),
    }.items():
        table = table.set_column(
            table.column_names.index(name), name, table[name].cast(data_type)
        )
    fees = pa.array(
        [rng.choice([None, 1.5, -1.5, NAN, INF]) for _ in rows], pa.float64()
    )
    return table.add_column(table.column_names.index("file_path"), "booking_fee", fees)


def _make_source_files(rows: list[dict]) -> pa.Table:
    """Build three successive versions of a source file: missing, truncated and complete."""
    sink = pa.BufferOutputStream()
    pq.write_table(make_arrow_table(rows, schemas.SOURCE), sink)
    parquet_bytes = sink.getvalue().to_pybytes()
    metadata = {
        "url": "https://example.org/trips.parquet",
        "file_year": 2023,
        "file_month": 1,
    }
    versions = enumerate([None, parquet_bytes[:99], parquet_bytes], 1)
    return make_arrow_table(
        (
            {**metadata, "version_id": run, "from_run": run, "content": content}
            for run, content in versions
        ),
        schemas.SOURCE_FILES,
    )


def _text(rng: random.Random, num_rows: int = 300) -> pa.Table:
    numeric_columns = [
        "vendorid",
        "passenger_count",
        "total_amount",
        "ratecodeid",
        "airport_fee",
    ]
    columns = {name: rng.choices(_TEXT_NUMBERS, k=num_rows) for name in numeric_columns}
    columns |= {
        name: rng.choices(_TEXT_TIMES, k=num_rows) for name in (PICKUP, DROPOFF)
    }
    years, months = (pa.array([value] * num_rows, pa.int32()) for value in (2023, 1))
    return pa.table(
        {
            **columns,
            "file_path": ["text"] * num_rows,
            "file_year": years,
            "file_month": months,
        }
    )


def _make_correction(rng: random.Random, correction_id: int, target_trip: dict) -> dict:
    delay = timedelta(
        days=rng.choice([-1, 0, 3, 3, 90]), microseconds=rng.choice([0, 0, 1])
    )
    new_values = _make_trip(rng, 1)
    return {
        **target_trip,
        "correction_id": correction_id,
        "issued_at": (target_trip[PICKUP] or at("2023-03-01")) + delay,
        "passenger_count": new_values["passenger_count"],
        "total_amount": new_values["total_amount"],
    }


def _make_fetch_attempt(rng: random.Random, attempt_id: int) -> dict:
    origin = _make_origin(rng, rng.choice([1, 2, 3, 9, 13]))
    return {
        **origin,
        "attempt_id": attempt_id,
        "started_at": origin["_ingestion_timestamp"],
        "finished_at": rng.choice([None, at("2023-09-01"), at("2023-09-01")]),
        "http_status": rng.choice([None, 200, 200, 200, 404]),
        "expected_bytes": rng.choice([None, 0, 10]),
        "written_bytes": rng.choice([0, 5, 10]),
        "declared_rows": rng.choice([None, None, 0, 70, 500]),
        "error_text": rng.choice([None, "", "cut\noff"]),
    }

"""Test cleaning rule boundary values, predicate pushdown, and column and partition pruning."""

from __future__ import annotations

import math

import pytest

from farelake import DEFAULT_PERIOD, Month, Period
from farelake.functions import rules
from farelake.marts import questions
from farelake.operators.cleaning import clean
from farelake.plans import silver
from farelake.quality import violations
from farelake.schemas import DROPOFF, PICKUP, SILVER
from farelake.sources import datasets
from tests.builders import at, make_df, trip, values
from tests.compare import get_query_plan

CASES = [
    (trip(), None),
    (trip(VendorID=None), None),
    (trip(passenger_count=1.9), None),
    (trip(passenger_count=2.0**31 - 0.5), None),
    *(
        (trip(passenger_count=n), "passengers")
        for n in (None, 0.0, 0.99, -1.0, math.nan, 2.0**31, 1e20)
    ),
    *((trip(total_amount=amount), None) for amount in (0.0, -0.0, math.nan, math.inf)),
    *((trip(total_amount=amount), "amount") for amount in (None, -0.01, -math.inf)),
    (trip(minutes=0), None),
    (trip(minutes=-0.001), "interval"),
    (trip(None), "interval"),
    (trip(**{DROPOFF: None}), "interval"),
    (trip("2023-01-01 00:00:00"), None),
    (trip("2023-05-31 23:59:59.999999"), None),
    (trip("2022-12-31 23:59:59.999999"), "period"),
    (trip("2023-06-01 00:00:00"), "period"),
    (
        trip("2031-01-01", minutes=-1, passenger_count=0.0, total_amount=-1.0),
        "passengers",
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rows_pass_or_are_rejected_with_first_failed_rule(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    bronze_df = make_df(
        spark, ({**row, "PULocationID": i} for i, (row, _) in enumerate(CASES))
    )

    validated_df = bronze_df.withColumn(
        "reason", rules.first_failed_rule(DEFAULT_PERIOD)
    )
    assert values(validated_df, "PULocationID", "reason") == [
        (i, reason) for i, (_, reason) in enumerate(CASES)
    ]
    valid_df = bronze_df.filter(rules.passes_rules(DEFAULT_PERIOD))
    assert values(valid_df, "PULocationID") == [
        i for i, (_, reason) in enumerate(CASES) if reason is None
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_casts_truncate_and_return_null_on_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    bronze_df = make_df(
        spark, [trip(passenger_count=2.9, VendorID=2**32 + 1), trip(VendorID=-(2**31))]
    )
    trips_df = clean(bronze_df, DEFAULT_PERIOD)
    assert trips_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SILVER
    ]
    assert values(trips_df, "VendorID", "passenger_count") == [(None, 2), (-(2**31), 1)]


def test_deduplicates_after_casting_and_across_files(spark):
    duplicate_pairs = [
        (
            trip(passenger_count=3.0),
            trip(passenger_count=3.7, filed=2, trip_distance=9.0),
        ),
        (trip(total_amount=0.0), trip(total_amount=-0.0)),
        (trip(total_amount=math.nan), trip(total_amount=math.nan)),
        (trip(VendorID=None), trip(VendorID=None)),
    ]
    bronze_df = make_df(
        spark,
        [row for pair in duplicate_pairs for row in pair]
        + [trip(total_amount=-1.0)] * 2,
    )
    assert clean(bronze_df, DEFAULT_PERIOD).count() == 4
    assert tuple(violations.summarize_cleaning(bronze_df, DEFAULT_PERIOD).first()) == (
        10,
        4,
        6,
        2,
        4,
    )


def test_strict_file_month_drops_trips_found_only_in_another_months_file(spark):
    bronze_df = make_df(spark, [trip(), trip(filed=2), trip(filed=2, total_amount=7.0)])
    assert values(clean(bronze_df, DEFAULT_PERIOD), "total_amount") == [7.0, 10.0]
    assert values(
        clean(bronze_df, DEFAULT_PERIOD, strict_file_month=True), "total_amount"
    ) == [10.0]


def test_timestamp_in_dst_gap_keeps_its_hour(spark, configure, lake):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    silver.publish(lake, make_df(spark, [trip("2023-03-12 02:30")]))
    assert values(lake.silver.read(), PICKUP, "trip_hour") == [
        (at("2023-03-12 02:30"), 2)
    ]


def test_period_supports_non_contiguous_months_and_year_end(spark):
    pickup_times = [
        "2023-09-30",
        "2023-10-01",
        "2023-11-15",
        "2023-12-31 23:59",
        "2024-01-01",
    ]
    trips_df = clean(make_df(spark, map(trip, pickup_times)), Period(2023, [12, 10]))
    assert values(trips_df, "trip_month") == [10, 12]


@pytest.mark.parametrize("months", [[], [0], [12, 13]])
def test_period_rejects_empty_or_invalid_months(months):
    with pytest.raises(ValueError, match="months from 1 to 12"):
        Period(2023, months)


def test_excluding_unknown_rule_raises(spark):
    with pytest.raises(ValueError, match="distance"):
        rules.passes_rules(DEFAULT_PERIOD, without=["distance"])


def test_cleaning_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, test_data
):
    plan = get_query_plan(
        clean(datasets.bronze(spark, str(test_data / "sf0.001")), DEFAULT_PERIOD)
    )
    assert f"GreaterThanOrEqual({PICKUP},2023-01-01T00:00)" in plan
    assert f"LessThan({PICKUP},2023-06-01T00:00)" in plan
    assert "trip_distance" not in plan
    assert plan.count("hashpartitioning") == 1


def test_hourly_passengers_prunes_partitions_and_columns(spark, lake):
    silver.publish(lake, make_df(spark, [trip(), trip("2023-05-02 09:00")]))
    plan = get_query_plan(
        questions.hourly_passengers(lake.silver.read(), Month(2023, 5))
    )
    assert "trip_month=5" in plan and "trip_month=1" not in plan
    assert "ReadSchema: struct<passenger_count:int,trip_hour:int>" in plan


def test_sql_and_dataframe_results_match_and_round_half_up(spark):
    counts = [2.0] + [1.0] * 199
    rows = [
        trip("2023-05-02 09:00", minutes=n, passenger_count=count)
        for n, count in enumerate(counts)
    ]
    trips_df = clean(make_df(spark, [*rows, trip()]), DEFAULT_PERIOD)
    may = Month(2023, 5)

    assert questions.hourly_passengers_sql(trips_df, may).collect() == [(9, 1.01, 200)]
    assert questions.hourly_passengers(trips_df, may).collect() == [(9, 1.01, 200)]
    assert questions.monthly_amount_sql(trips_df).collect() == sorted(
        questions.monthly_amount(trips_df).collect()
    )

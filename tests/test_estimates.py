"""Test that approximate aggregates stay within their stated error bounds of the exact results."""

from __future__ import annotations

import math

import pytest

from farelake import Month
from farelake.estimates import counts, sketches
from farelake.operators.frames import union_by_name
from farelake.queries import analyses, inputs
from farelake.schemas import PICKUP
from tests import compare
from tests.builders import list_data_files, make_df, trip, values


def test_quantile_rank_error_is_within_half_a_percent(spark, each_data_dir):
    trips_pdf = compare.query_duckdb(
        each_data_dir, "SELECT trip_month, total_amount FROM valid"
    )
    estimates = analyses.approx_amount_quantiles(spark, each_data_dir).collect()
    assert len(estimates) == (trips_pdf.trip_month.nunique() + 1) * len(
        sketches.PERCENTILES
    )
    for month, percentile, count, amount in estimates:
        amounts = trips_pdf.total_amount[(trips_pdf.trip_month == month) | (month == 0)]
        assert count == len(amounts) and amounts.min() <= amount <= amounts.max()
        assert (amounts < amount).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (amounts <= amount).sum() >= (percentile / 100 - 0.005) * count - 1


def test_distinct_trips_are_estimated_within_three_percent(spark, each_data_dir):
    exact_pdf = compare.query_duckdb(
        each_data_dir,
        """SELECT _year, _month, count(*), count(DISTINCT (VendorID, pickup, dropoff)),
                  (SELECT count(DISTINCT (VendorID, pickup, dropoff)) FROM judged e
                   WHERE (e._year, e._month) <= (j._year, j._month))
           FROM judged j GROUP BY _year, _month ORDER BY _year, _month""",
    )
    estimates = sorted(analyses.approx_distinct_trips(spark, each_data_dir).collect())
    for estimate, expected in zip(
        estimates, exact_pdf.itertuples(index=False), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)


def test_new_month_is_sketched_incrementally(spark, lake):
    table = sketches.store_key_sketches(
        lake, make_df(spark, [trip(), trip(), trip(VendorID=None)])
    )
    january_files = list_data_files(table)
    february_df = make_df(spark, [trip(filed=2), trip("2023-02-05")])
    sketches.store_key_sketches(lake, february_df, [Month(2023, 2)])

    assert january_files < list_data_files(table)
    estimates_df = sketches.estimate_distinct_keys(table.read())
    assert values(estimates_df, "_month", "qtd", "month_keys", "cumulative_keys") == [
        (1, 3, 2, 2),
        (2, 2, 2, 3),
    ]


def test_ten_percent_sample_has_expected_size_and_mean(spark, each_data_dir):
    trips_pdf = compare.query_duckdb(
        each_data_dir, "SELECT trip_month, total_amount FROM valid"
    )
    estimates = analyses.sampled_monthly_avg_amount(spark, each_data_dir).collect()
    assert len(estimates) == trips_pdf.trip_month.nunique()
    for month, count, sample_size, mean, std_error in estimates:
        amounts = trips_pdf.total_amount[trips_pdf.trip_month == month]
        assert count == len(amounts) and abs(sample_size - count / 10) <= 2 * math.sqrt(
            count
        )
        assert (mean is None, std_error is None) == (sample_size == 0, sample_size < 2)
        if sample_size >= 30:
            assert abs(mean - amounts.mean()) <= 6 * amounts.std() / math.sqrt(
                sample_size
            )


def test_sample_is_independent_of_partitioning(spark, awkward_dir):
    trips_df = inputs.valid_trips(spark, awkward_dir)
    original, repartitioned = (
        counts.sampled_monthly_amount(df).toArrow()
        for df in (trips_df, trips_df.repartition(7))
    )
    compare.assert_tables_equal(original, repartitioned)


def test_standard_error_is_computed_from_sampled_amounts(spark):
    trips_df = make_df(
        spark, [trip(total_amount=amount) for amount in (4.0, 10.0, 10.0)]
    )
    assert counts.sampled_monthly_amount(trips_df, one_in=1).first() == pytest.approx(
        (1, 3, 3, 8.0, 2.0)
    )


def test_rows_with_duplicate_amounts_are_sampled_independently(spark):
    amounts_df = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, 7, id % 50) * 1D AS total_amount"
    )
    trips_df = amounts_df.selectExpr("*", f"TIMESTAMP_NTZ '2023-01-10' AS {PICKUP}")
    samples_pdf = union_by_name(
        counts.sampled_monthly_amount(trips_df, seed=seed) for seed in range(12)
    ).toPandas()
    assert set(samples_pdf.trips) == {200_000}
    assert (samples_pdf.sample_trips - 20_000).abs().max() <= 2 * math.sqrt(200_000)
    assert 0.5 <= samples_pdf.est_amount.std() / samples_pdf.std_error.mean() <= 1.6

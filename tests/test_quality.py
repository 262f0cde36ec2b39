"""Data quality checks detect the anomalies they target and ignore normal variation."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import pytest

from farelake import Period
from farelake.operators import joins
from farelake.quality import profiles, repeats
from tests.builders import at, make_df, trip, values

PICKUPS = [at("2023-01-10 08:00") + timedelta(minutes=offset) for offset in range(3000)]


def test_volume_alerts_flag_missing_and_doubled_days_but_not_weekend_dips(spark):
    days = [at("2023-02-01 12:00") + timedelta(days=offset) for offset in range(28)]
    volumes = {day: (30 if day.weekday() >= 5 else 100) + day.day % 5 for day in days}
    volumes[at("2023-02-07 12:00")] = 0
    volumes[at("2023-02-16 12:00")] *= 2
    bronze_df = make_df(
        spark, [trip(day) for day, count in volumes.items() for _ in range(count)]
    )

    alerts_df = profiles.detect_volume_anomalies(bronze_df, Period(2023, [2]))
    expected = [(date(2023, 2, 7), "shortfall"), (date(2023, 2, 16), "surplus")]
    assert values(alerts_df, "trip_date", "kind") == expected


@pytest.fixture(params=["roomy", "saturated"])
def sieved(request, monkeypatch) -> Iterator[None]:
    """Run with a Bloom filter that must drop nearly all non-matching trips, and a saturated one-word one."""
    candidate_counts = []

    def spy_possible_matches(*args):
        candidates_df = joins.possible_matches(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    for module in (profiles, repeats):
        monkeypatch.setattr(module, "possible_matches", spy_possible_matches)
    if request.param == "saturated":
        monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 1)
    yield
    (row_count,) = candidate_counts
    assert row_count < 100 if request.param == "roomy" else row_count > 1000


def test_refund_matching_prefilters_charges_with_bloom_filter(spark, sieved):
    charges = [trip(pickup, VendorID=None) for pickup in PICKUPS]
    matched_refunds = [
        trip(pickup, VendorID=None, total_amount=-10.0) for pickup in PICKUPS[:30]
    ]
    unmatched_refunds = [
        trip(pickup, VendorID=None, total_amount=-7.0) for pickup in PICKUPS[:20]
    ]

    refunds_df = repeats.match_refunds(
        make_df(spark, charges + 2 * matched_refunds + unmatched_refunds)
    )
    assert values(refunds_df, "total_amount", "matched") == 30 * [
        (-10.0, True)
    ] + 20 * [(-7.0, False)]


def test_month_spillover_prefilters_trips_with_bloom_filter(spark, sieved):
    in_month = [trip(pickup, VendorID=None) for pickup in PICKUPS]
    duplicates = [trip(pickup, VendorID=None, filed=2) for pickup in PICKUPS[:30]]
    spillover_only = [trip(pickup, filed=2) for pickup in PICKUPS[:20]]

    summary_df = profiles.summarize_month_spillover(
        make_df(spark, in_month + duplicates + 2 * spillover_only)
    )
    assert values(summary_df, "month_offset", "qtd", "only_stray") == [
        (-1, 70, 40),
        (0, len(PICKUPS), 0),
    ]

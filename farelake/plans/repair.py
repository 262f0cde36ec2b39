"""Detect and repair months where the silver or gold tables have drifted from a full rebuild.

Incremental jobs assume the existing layers are correct. A skipped run, a lost file or a manual
change silently breaks that assumption, so the layers should be reconciled against bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.marts import questions
from farelake.operators.frames import union_by_name
from farelake.period import in_months, distinct_months
from farelake.plans import gold, silver
from farelake.schemas import REQUIRED, TRIP_MONTH
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.scratch import snapshot

# Maximum error from rounding a mean to cents, regardless of how ties are broken.
_ROUNDING_TOLERANCE = 0.005 + 1e-9


def check(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Report, per trip month, whether silver and both gold tables match a rebuild from ``bronze``.

    Trips are compared by row count and an order-independent checksum, so silver rows are scanned
    but never shuffled or joined. Previously applied corrections do not count as drift.
    """
    rebuilt = snapshot(
        _aggregate_by_hour(silver.recompute_months(lake, bronze, list(lake.period)))
    )
    expected = _summarize_by_month(rebuilt, "expected")
    actual = _summarize_by_month(_aggregate_by_hour(lake.silver.read()), "silver")
    gold_monthly = lake.monthly_amount.read().toDF(
        *TRIP_MONTH, "gold_mean", "gold_trips"
    )
    metrics = union_by_name(
        [expected, actual, gold_monthly, _find_mismatched_hours(lake, rebuilt)]
    )
    count_columns = ["expected_trips", "silver_trips", "gold_trips"]
    return (
        metrics.groupBy(*TRIP_MONTH)
        .agg(
            *(
                F.max(name).alias(name)
                for name in metrics.columns
                if name not in TRIP_MONTH
            )
        )
        .fillna(0, count_columns)
        .selectExpr(
            *TRIP_MONTH,
            *count_columns,
            "silver_trips = expected_trips AND silver_checksum <=> expected_checksum AS silver_current",
            f"""gold_trips = expected_trips AND wrong_hour IS NULL
                AND (gold_mean <=> expected_mean OR abs(gold_mean - expected_mean) <= {_ROUNDING_TOLERANCE})
                AS gold_current""",
        )
    )


def mend(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Rebuild the months that fail :func:`check` and return the pre-repair report."""
    report = snapshot(check(lake, bronze))
    silver.reprocess(
        lake, bronze, distinct_months(report.filter("NOT silver_current"), TRIP_MONTH)
    )
    gold.refresh(
        lake,
        distinct_months(
            report.filter("NOT (silver_current AND gold_current)"), TRIP_MONTH
        ),
    )
    return report


def _aggregate_by_hour(trips: DataFrame) -> DataFrame:
    """Compute reconciliation metrics per trip month and hour of day."""
    return trips.groupBy(*TRIP_MONTH, "trip_hour").agg(
        F.count("*").alias("qtd_corridas"),
        F.bit_xor(F.xxhash64(*REQUIRED.names)).alias("checksum"),
        F.sum("total_amount").alias("revenue"),
        F.round(F.avg("passenger_count"), 2).alias("media_passenger_count"),
    )


def _summarize_by_month(hourly_metrics: DataFrame, prefix: str) -> DataFrame:
    return hourly_metrics.groupBy(*TRIP_MONTH).agg(
        F.sum("qtd_corridas").alias(f"{prefix}_trips"),
        F.bit_xor("checksum").alias(f"{prefix}_checksum"),
        (F.sum("revenue") / F.sum("qtd_corridas")).alias(f"{prefix}_mean"),
    )


def _find_mismatched_hours(lake: Lakehouse, rebuilt: DataFrame) -> DataFrame:
    """Return the hours in May where the hourly gold table differs from the rebuild."""
    may = questions.get_may_month(lake.period)
    gold_hourly = lake.hourly_passengers.read()
    combined = (
        rebuilt.filter(in_months(TRIP_MONTH, [may]))
        .select(gold_hourly.columns)
        .union(gold_hourly)
    )
    mismatches = combined.groupBy(*combined.columns).count().filter("count != 2")
    return mismatches.select(*map(F.lit, may), "trip_hour").toDF(
        *TRIP_MONTH, "wrong_hour"
    )

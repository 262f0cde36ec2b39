"""Reports on cleaning rule violations in bronze and the impact of each rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import rules
from farelake.functions.numbers import finite_or_null
from farelake.operators.cleaning import cast_required_columns
from farelake.operators.joins import join_null_safe
from farelake.period import Period
from farelake.schemas import (
    CHARGE_COLUMNS,
    DROPOFF,
    FILE_MONTH,
    PICKUP,
    REQUIRED,
    TRIP_KEY,
)

# Maximum allowed difference between a total and the sum of its charges.
AMOUNT_TOLERANCE = 0.005


def build_violation_checks(period: Period) -> dict[str, Column]:
    """Build ten independent violation predicates, keyed by name.

    Value checks do not flag nulls, so a null is counted only by its own null check.
    """
    cleaning_rules = rules.cleaning_rules(period)
    return {
        "passengers_null": F.isnull("passenger_count"),
        "passengers_invalid": ~cleaning_rules["passengers"],
        "amount_null": F.isnull("total_amount"),
        "amount_negative": ~cleaning_rules["amount"],
        "amount_nan": F.isnan("total_amount"),
        "pickup_null": F.isnull(PICKUP),
        "dropoff_null": F.isnull(DROPOFF),
        "dropoff_before_pickup": ~cleaning_rules["interval"],
        "outside_period": ~cleaning_rules["period"],
        "outside_file_month": ~rules.in_own_file_month(),
    }


def build_quality_report(bronze: DataFrame, period: Period) -> DataFrame:
    """Report violation counts and pass/fail status per file month and check, in one scan of bronze."""
    checks = build_violation_checks(period)
    counts = bronze.groupBy(*FILE_MONTH).agg(
        F.count("*").alias("checked_rows"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    return counts.unpivot(
        [*FILE_MONTH, "checked_rows"], list(checks), "rule", "violations"
    ).selectExpr(
        *FILE_MONTH,
        "rule",
        "checked_rows",
        "violations",
        "violations / checked_rows AS violation_share",
        "violations = 0 AS passed",
    )


def summarize_cleaning(bronze: DataFrame, period: Period) -> DataFrame:
    """Return a one-row summary of bronze rows retained, rejected by a rule or dropped as duplicates.

    Uses a single scan. Values in rejected rows are nulled first, so they shuffle as one group.
    """
    flagged_trips = cast_required_columns(
        bronze, rules.passes_rules(period).eqNullSafe(True).alias("accepted")
    )
    masked_columns = (F.expr(f"if(accepted, {name}, NULL)") for name in REQUIRED.names)
    totals = (
        flagged_trips.groupBy("accepted", *masked_columns)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS rows_before",
            "count_if(accepted) AS rows_after",
            "coalesce(sum(count) FILTER (WHERE NOT accepted), 0) AS rejected",
        )
    )
    return totals.selectExpr(
        "rows_before",
        "rows_after",
        "rows_before - rows_after AS rows_removed",
        "rejected",
        "rows_before - rows_after - rejected AS duplicates",
    )


def measure_rule_impact(bronze: DataFrame, period: Period) -> DataFrame:
    """Compute monthly trip count and mean amount with all rules, and with each one disabled in turn.

    All five scenarios are weights on the same distinct rows, so they share one large shuffle.
    """
    trip_counts = (
        cast_required_columns(bronze.filter(period.contains(PICKUP)))
        .groupBy(*REQUIRED.names)
        .count()
    )
    unit_weight = F.lit(1).cast("bigint")
    weights = {
        "all_rules": F.when(rules.passes_rules(period), unit_weight),
        "no_dedup": F.when(rules.passes_rules(period), F.col("count")),
        "no_passenger_rule": F.when(
            rules.passes_rules(period, without=["passengers"]), unit_weight
        ),
        "no_amount_rule": F.when(
            rules.passes_rules(period, without=["amount"]), unit_weight
        ),
        "no_interval_rule": F.when(
            rules.passes_rules(period, without=["interval"]), unit_weight
        ),
    }
    weighted_trips = trip_counts.select(
        F.month(PICKUP).alias("trip_month"),
        finite_or_null("total_amount").alias("amount"),
        *(weight.alias(name) for name, weight in weights.items()),
    )
    metrics = weighted_trips.groupBy("trip_month").agg(
        *(
            F.expr(
                f"struct(sum({name}) AS trips, sum({name} * amount)"
                f" / sum({name}) FILTER (WHERE amount IS NOT NULL) AS avg_total_amount)"
            ).alias(name)
            for name in weights
        )
    )
    return (
        metrics.unpivot("trip_month", list(weights), "scenario", "figures")
        .select("scenario", "trip_month", "figures.*")
        .filter("trips > 0")
    )


def check_fare_components(bronze: DataFrame) -> DataFrame:
    """Report how often and how much totals differ from their summed charges, per file month and vendor."""
    charges = [f"coalesce({name}, 0D)" for name in CHARGE_COLUMNS]
    all_finite = " AND ".join(
        f"abs({value}) < double('inf')" for value in ("total_amount", *charges)
    )
    discrepancy = F.expr(f"total_amount - ({' + '.join(charges)})")
    return (
        bronze.filter(all_finite)
        .groupBy(*FILE_MONTH, "VendorID")
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(discrepancy > AMOUNT_TOLERANCE).alias("over_rows"),
            F.count_if(discrepancy < -AMOUNT_TOLERANCE).alias("under_rows"),
            F.sum(
                F.when(
                    F.abs(discrepancy) > AMOUNT_TOLERANCE, F.abs(discrepancy)
                ).otherwise(0.0)
            ).alias("gap_sum"),
        )
    )


def get_rejected_rows(bronze: DataFrame, period: Period) -> DataFrame:
    """Return the uncast rows that cleaning rejects, each with its first failed rule and source file."""
    reason = rules.first_failed_rule(period).alias("reason")
    rejected = bronze.filter(rules.is_false_or_null(rules.passes_rules(period)))
    return rejected.select(reason, *REQUIRED.names, "_source_file", *FILE_MONTH)


def summarize_repairability(
    quarantined: DataFrame, corrections: DataFrame, period: Period
) -> DataFrame:
    """Count quarantined rows that have a valid correction, only invalid corrections, or none.

    Both sides are aggregated by trip key first, so duplicates cause neither join fan-out nor skew.
    """
    group_columns = (*FILE_MONTH, "reason")
    quarantined_counts = quarantined.groupBy(*group_columns, *TRIP_KEY).count()
    has_valid_correction = F.bool_or(rules.passes_rules(period).eqNullSafe(True)).alias(
        "sound"
    )
    correction_status = corrections.groupBy(*TRIP_KEY).agg(has_valid_correction)
    outcomes = {
        "repaired": "sound",
        "still_bad": "NOT sound",
        "uncorrected": "sound IS NULL",
    }
    return (
        join_null_safe(quarantined_counts, correction_status, TRIP_KEY, "left")
        .groupBy(*group_columns)
        .agg(
            F.sum("count").alias("quarantined"),
            *(
                F.expr(f"sum(if({condition}, count, 0))").alias(name)
                for name, condition in outcomes.items()
            ),
        )
    )

"""Revenue by month, day, vendor and payment type, and the distribution of trip amounts.

Window functions run over aggregates with one row per day, month or payment type, never over trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import finite_sum, is_finite
from farelake.functions.times import DAY
from farelake.operators.cleaning import (
    clean,
    apply_cleaning_rules,
    cast_required_columns,
)
from farelake.operators.frames import time_spine
from farelake.operators.joins import join_null_safe
from farelake.operators.ordered import cumulative_counts, order_statistics
from farelake.period import Period
from farelake.schemas import LOADED_AT, PICKUP, REQUIRED, TRIP_KEY, TRIP_MONTH
from farelake.sources.scratch import snapshot

PERCENTILES = (25, 50, 75, 95, 99)
COMPLETENESS_PERCENTS = (50, 90, 99, 100)


def fleet_revenue(silver: DataFrame) -> DataFrame:
    """Return total fleet revenue per month, with the average monthly revenue for the year."""
    monthly_totals = silver.groupBy(*TRIP_MONTH).agg(
        F.sum("total_amount").alias("month_revenue")
    )
    avg_revenue = F.avg("month_revenue").over(Window.partitionBy("trip_year"))
    return monthly_totals.withColumn("avg_monthly_revenue", avg_revenue)


def revenue_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of trips, passengers and revenue over month, vendor and hour.

    ``level`` is the grouping id, with one bit per rolled-up column. It distinguishes subtotals from
    null-vendor groups. Pre-aggregating at the finest grain avoids expanding each trip into eight rows.
    """
    dimensions = ("trip_month", "VendorID", "trip_hour")
    measures = ("trips", "passengers", "revenue")
    base_totals = silver.groupBy(*dimensions).agg(
        F.count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("total_amount").alias("revenue"),
    )
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube.selectExpr(
        "level", *dimensions, *measures, "revenue / trips AS avg_total_amount"
    )


def daily_trend(silver: DataFrame, period: Period) -> DataFrame:
    """Return daily revenue with its 7-day moving average, month-to-date total and week-over-week ratio."""
    totals = silver.groupBy(F.to_date(PICKUP).alias("trip_date")).agg(
        F.count("*").alias("trips"), finite_sum("total_amount").alias("revenue")
    )
    daily_totals = (
        time_spine(silver.sparkSession, period, DAY)
        .filter(period.contains("start"))
        .select("slot", F.to_date("start").alias("trip_date"))
        .join(totals, "trip_date", "left")
        .fillna(0, ["trips", "revenue"])
    )
    year_window = Window.partitionBy(F.year("trip_date")).orderBy("slot")
    month_window = Window.partitionBy(
        F.year("trip_date"), F.month("trip_date")
    ).orderBy("slot")
    prior_week_revenue = F.max("revenue").over(year_window.rangeBetween(-7, -7))
    return daily_totals.select(
        "trip_date",
        "trips",
        "revenue",
        F.avg("revenue").over(year_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(month_window).alias("month_to_date"),
        F.try_divide("revenue", prior_week_revenue).alias("week_ratio"),
    )


def payment_breakdown(trips: DataFrame) -> DataFrame:
    """Return monthly revenue by vendor and payment type, split into fares, tips, tolls and airport fees."""
    charge_cols = {
        "fares": "fare_amount",
        "tips": "tip_amount",
        "tolls": "tolls_amount",
        "airport_fees": "airport_fee",
    }
    group_cols = ("trip_month", "VendorID", "payment_type")
    totals = trips.groupBy(*group_cols).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        *(
            finite_sum(source_col).alias(name)
            for name, source_col in charge_cols.items()
        ),
    )
    return totals.selectExpr(
        *group_cols,
        "trips",
        "trips / sum(trips) OVER (PARTITION BY trip_month) AS trip_share",
        "revenue",
        *charge_cols,
        "CASE WHEN fares > 0 THEN tips / fares END AS tip_rate",
    )


def monthly_stats_by_load_day(bronze: DataFrame, period: Period) -> DataFrame:
    """Return each month's cumulative trip count and average amount as of each load date that added trips."""
    first_seen = (
        apply_cleaning_rules(bronze, period, LOADED_AT)
        .groupBy(*REQUIRED.names)
        .agg(F.to_date(F.min(LOADED_AT)).alias("load_date"))
    )
    increments = first_seen.groupBy(
        F.month(PICKUP).alias("trip_month"), "load_date"
    ).agg(F.count("*").alias("new_trips"), F.sum("total_amount").alias("new_revenue"))
    running_window = Window.partitionBy("trip_month").orderBy("load_date")
    cumulative_trips = F.sum("new_trips").over(running_window)
    return increments.select(
        "trip_month",
        "load_date",
        "new_trips",
        cumulative_trips.alias("qtd_corridas"),
        (F.sum("new_revenue").over(running_window) / cumulative_trips).alias(
            "avg_total_amount"
        ),
    )


def load_completion_lag(bronze: DataFrame, period: Period) -> DataFrame:
    """Return the days from month end until each month's loaded trips reached each completeness threshold."""
    month_end = f"last_day(make_date({period.year}, trip_month, 1))"
    loads = monthly_stats_by_load_day(bronze, period).selectExpr(
        "*",
        f"datediff(load_date, {month_end}) AS days",
        "sum(new_trips) OVER (PARTITION BY trip_month) AS trips",
    )
    return loads.groupBy("trip_month", "trips").agg(
        *(
            F.expr(
                f"min(days) FILTER (WHERE 100 * qtd_corridas >= {percent} * trips) AS days_to_{percent}"
            )
            for percent in COMPLETENESS_PERCENTS
        )
    )


def net_of_refunds(bronze: DataFrame, period: Period) -> DataFrame:
    """Return monthly revenue and average trip amount, excluding refunded trips.

    Cleaning drops a refund but keeps the charge that it reverses: a silver trip with the same
    vendor and timestamps and the negated amount. Non-finite amounts are ignored.
    """
    join_keys = (*TRIP_KEY, "total_amount")
    finite_rows = bronze.filter(is_finite("total_amount"))
    refunds = cast_required_columns(
        finite_rows.filter(period.contains(PICKUP)).filter("total_amount < 0")
    )
    reversed_charges = refunds.selectExpr(
        *TRIP_KEY, "-total_amount AS total_amount", "true AS refunded"
    )
    return (
        join_null_safe(
            clean(finite_rows, period),
            snapshot(reversed_charges.distinct()),
            join_keys,
            "left",
        )
        .withColumn("kept", F.expr("if(refunded, NULL, total_amount)"))
        .groupBy(*TRIP_MONTH)
        .agg(
            F.count("*").alias("trips"),
            F.count("refunded").alias("refunded_trips"),
            F.sum("total_amount").alias("gross_revenue"),
            finite_sum("kept").alias("net_revenue"),
            F.avg("kept").alias("net_avg_amount"),
        )
    )


def amount_percentiles(silver: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of each month's finite amounts."""

    def get_scaled_position(n: Column, percent: int) -> Column:
        """Return the percentile's 0-based position, scaled by 100 to keep it an exact integer."""
        return (n - 1) * percent

    def get_bounding_ranks(n: Column) -> dict[str, Column]:
        ranks = {}
        for percent in PERCENTILES:
            lower = (
                F.call_function("div", get_scaled_position(n, percent), F.lit(100)) + 1
            )
            ranks |= {
                f"below_{percent}": lower,
                f"above_{percent}": F.least(lower + 1, n),
            }
        return ranks

    def interpolate(percent: int) -> Column:
        lower = F.col(f"below_{percent}")
        upper = F.col(f"above_{percent}")
        fraction = get_scaled_position(F.col("n"), percent) % 100 / 100
        return (lower + (upper - lower) * fraction).alias(f"p{percent}")

    amounts = silver.filter(is_finite("total_amount"))
    order_stats = order_statistics(
        amounts, ["trip_month"], "total_amount", get_bounding_ranks
    )
    return order_stats.select(
        "trip_month", F.col("n").alias("trips"), *map(interpolate, PERCENTILES)
    )


def amount_drift(silver: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the trip amounts of consecutive months."""
    counts = (
        silver.filter(is_finite("total_amount"))
        .groupBy("trip_month", "total_amount")
        .count()
    )
    # Emit each month's counts twice: once for that month and once as the next month's baseline.
    paired_counts = (
        counts.selectExpr(
            "total_amount",
            "stack(2, trip_month, count, 0L, trip_month + 1, 0L, count)"
            " AS (trip_month, trips, previous_trips)",
        )
        .groupBy("trip_month", "total_amount")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("previous_trips").alias("previous_trips"),
        )
    )
    cdf_diff = (
        "abs(trips_upto / trips_total - previous_trips_upto / previous_trips_total)"
    )
    return (
        cumulative_counts(
            paired_counts, ["trip_month"], "total_amount", ["trips", "previous_trips"]
        )
        .filter("trips_total > 0 AND previous_trips_total > 0")
        .groupBy("trip_month")
        .agg(
            F.max("trips_total").alias("trips"),
            F.max("previous_trips_total").alias("previous_trips"),
            F.max(F.expr(cdf_diff)).alias("max_gap"),
        )
    )

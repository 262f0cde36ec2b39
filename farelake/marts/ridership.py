"""Ridership, occupancy and trip concurrency over time.

Trips are never exploded into the hours or days they span. Each trip emits a positive delta at its
start and a negative delta at its end, and a running sum over the period's hours gives the totals.
That window has at most one row per hour of the year, regardless of trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.times import DAY, HOUR, epoch_micros, from_micros, to_micros
from farelake.operators.frames import time_spine
from farelake.period import Period
from farelake.schemas import DROPOFF, PICKUP

# Inclusive (min, max) passenger count for each party size bucket.
PARTY_SIZE_RANGES = {
    "solo": (1, 1),
    "pairs": (2, 2),
    "small_groups": (3, 4),
    "large_groups": (5, 2**31 - 1),
}


def weekday_hour_grid(silver: DataFrame, period: Period) -> DataFrame:
    """Count trips and party sizes by month, weekday (1 is Monday) and hour, including empty groups."""
    group_cols = ("trip_month", "weekday", "trip_hour")
    passengers = F.col("passenger_count")
    counts = (
        silver.withColumn("weekday", F.weekday(PICKUP) + 1)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("trips"),
            *(
                F.count_if(passengers.between(*bounds)).alias(name)
                for name, bounds in PARTY_SIZE_RANGES.items()
            ),
            F.avg(passengers).alias("avg_passenger_count"),
        )
    )
    grid = (
        time_spine(silver.sparkSession, period, HOUR)
        .filter(period.contains("start") & (F.day("start") <= 7))
        .select(F.month("start"), F.weekday("start") + 1, F.hour("start"))
        .toDF(*group_cols)
    )
    return grid.join(counts, list(group_cols), "left").fillna(
        0, ["trips", *PARTY_SIZE_RANGES]
    )


def hourly_occupancy(silver: DataFrame, period: Period) -> DataFrame:
    """Return the overlapping trip count and the average active cabs and passengers per clock hour.

    A trip's partial first and last hours are summed directly, and the full hours in between are
    counted as integers. This avoids floating-point cancellation between large sums.
    """
    intervals = _trip_intervals(silver, period).selectExpr(
        "*", f"begin div {HOUR} AS first", f"(finish - 1) div {HOUR} AS last"
    )
    first_hour_fraction = F.expr(
        f"(least(finish, (first + 1) * {HOUR}) - begin) / {HOUR}"
    )
    last_hour_fraction = F.expr(f"if(last > first, finish - last * {HOUR}, 0) / {HOUR}")
    interval_totals = intervals.groupBy("first", "last").agg(
        F.count("*").alias("n"),
        F.sum("passenger_count").alias("riders"),
        F.sum(first_hour_fraction).alias("head_cabs"),
        F.sum(first_hour_fraction * F.col("passenger_count")).alias("head_riders"),
        F.sum(last_hour_fraction).alias("tail_cabs"),
        F.sum(last_hour_fraction * F.col("passenger_count")).alias("tail_riders"),
    )
    measures = ("part_trips", "part_cabs", "part_riders", "trips_step", "riders_step")
    # The deltas cover only the full hours strictly between a trip's first and last hour.
    events = interval_totals.selectExpr(f"""stack(4,
            first, n, head_cabs, head_riders, 0L, 0L,
            last, if(last > first, n, 0L), tail_cabs, tail_riders, 0L, 0L,
            least(first + 1, last), 0L, 0D, 0D, n, riders,
            last, 0L, 0D, 0D, -n, -riders
        ) AS (slot, {", ".join(measures)})""")
    hourly_totals = (
        time_spine(silver.sparkSession, period, HOUR)
        .join(
            events.groupBy("slot").agg(*(F.sum(m).alias(m) for m in measures)),
            "slot",
            "left",
        )
        .fillna(0, list(measures))
    )
    running_window = Window.partitionBy(F.year("start")).orderBy("slot")
    full_hour_trips = F.sum("trips_step").over(running_window)
    return hourly_totals.select(
        F.col("start").alias("hour_start"),
        (F.col("part_trips") + full_hour_trips).alias("trips"),
        (F.col("part_cabs") + full_hour_trips).alias("avg_cabs"),
        (F.col("part_riders") + F.sum("riders_step").over(running_window)).alias(
            "avg_on_board"
        ),
    ).filter((F.col("trips") > 0) & period.contains("hour_start"))


def daily_peak_concurrency(silver: DataFrame, period: Period) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it is first reached.

    Start and end deltas are summed per timestamp, and a sweep line runs over each hour in parallel.
    An hour's peak is its maximum running sum plus the trips carried over from earlier hours.
    """
    deltas = _trip_intervals(silver, period).selectExpr(
        "stack(2, begin, 1, finish, -1) AS (instant, step)"
    )
    # The peak can occur at midnight even if no trip starts or ends then.
    midnights = time_spine(silver.sparkSession, period, DAY).selectExpr(
        f"slot * {DAY}", "0"
    )
    net_deltas = (
        deltas.union(midnights)
        .groupBy("instant")
        .agg(F.sum("step").alias("step"))
        .withColumn("slot", F.expr(f"instant div {HOUR}"))
    )
    hour_window = Window.partitionBy("slot").orderBy("instant")
    hour_window = hour_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak_sort_key = F.struct("level", (-F.col("instant")).alias("earliness"))
    hourly_peaks = (
        net_deltas.withColumn("level", F.sum("step").over(hour_window))
        .groupBy("slot")
        .agg(F.sum("step").alias("net"), F.max(peak_sort_key).alias("peak"))
        .select(
            "slot", "net", "peak.level", (-F.col("peak.earliness")).alias("instant")
        )
        .withColumn("time", from_micros(F.col("instant")))
    )
    year_window = Window.partitionBy(F.year("time")).orderBy("slot")
    carryover = F.zeroifnull(
        F.sum("net").over(year_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        hourly_peaks.withColumn("level", F.col("level") + carryover)
        .filter(period.contains("time") & (F.col("level") > 0))
        .groupBy(F.to_date("time").alias("trip_date"))
        .agg(
            F.max("level").alias("peak_trips"),
            F.max_by("time", peak_sort_key).alias("peak_at"),
        )
    )


def _trip_intervals(silver: DataFrame, period: Period) -> DataFrame:
    """Return ``[begin, finish)`` intervals for trips with a positive duration, clipped to the period end."""
    clipped_end = F.least(to_micros(DROPOFF), F.lit(epoch_micros(period.end)))
    valid_trips = silver.filter(F.col(DROPOFF) > F.col(PICKUP))
    return valid_trips.select(
        to_micros(PICKUP).alias("begin"), clipped_end.alias("finish"), "passenger_count"
    )

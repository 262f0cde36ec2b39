"""Streaming demand aggregations, each maintained as a gold table.

The hourly and district aggregations keep one state row per time window (and district) in the period,
so state stays small regardless of trip volume and trips that arrive months late are still counted.
Each batch overwrites those tables from the full state, which is idempotent. There are too many zone
sessions for that approach, so each batch is merged into the stored sessions it affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.operators.cleaning import valid_trips
from farelake.operators.joins import broadcast_if_small
from farelake.period import distinct_months
from farelake.schemas import LOADED_AT, PICKUP, TRIP_MONTH
from farelake.session import setting
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.scratch import temporary_snapshot
from farelake.sources.tables import StreamBatch
from farelake.streaming.runner import start

PASSENGERS_TABLE = "passengers_by_clock_hour"
DISTRICTS_TABLE = "district_demand"
SESSIONS_TABLE = "zone_busy_spells"

_WINDOW_DURATION = "1 hour"
_SLIDE_DURATION = "15 minutes"
_SESSION_GAP = "10 minutes"
_MIN_STATE_STORES = 4


def hourly_passengers(
    lake: Lakehouse, bronze: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Count trips and passengers per clock hour. Trips loaded on or after the next month's 15th are late."""
    late_cutoff = F.date_add(F.last_day(PICKUP), 15)
    hourly_totals = (
        valid_trips(bronze, lake.period)
        .groupBy(F.window(PICKUP, _WINDOW_DURATION))
        .agg(
            F.count("*").alias("trips"),
            F.sum(F.floor("passenger_count")).alias("passengers"),
            F.count_if(F.to_date(LOADED_AT) >= late_cutoff).alias("late_trips"),
        )
    )

    def add_avg_passengers(df: DataFrame) -> DataFrame:
        avg_expr = "passengers / trips AS avg_passenger_count"
        return df.selectExpr(
            "window.start AS hour_start", "trips", "passengers", avg_expr, "late_trips"
        )

    return _maintain_gold_table(
        lake, PASSENGERS_TABLE, hourly_totals, add_avg_passengers, every
    )


def aggregate_district_demand(
    lake: Lakehouse, bronze: DataFrame, zones: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Aggregate trips and revenue per district over one-hour windows that slide every 15 minutes.

    Trips are pre-aggregated into 15-minute tumbling windows, so only those totals are expanded
    into their four sliding windows.
    """
    districts = broadcast_if_small(
        zones.selectExpr("location_id AS PULocationID", "district")
    )
    quarter_hour_totals = (
        valid_trips(bronze, lake.period)
        .join(districts, "PULocationID", "left")
        .groupBy(F.window(PICKUP, _SLIDE_DURATION).alias("quarter"), "district")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )

    def aggregate_sliding_windows(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(
                F.window("quarter.start", _WINDOW_DURATION, _SLIDE_DURATION), "district"
            )
            .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
            .selectExpr("window.start AS window_start", "district", "trips", "revenue")
        )

    return _maintain_gold_table(
        lake, DISTRICTS_TABLE, quarter_hour_totals, aggregate_sliding_windows, every
    )


def sessionize_pickups(
    lake: Lakehouse, bronze: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Group each zone's pickups into sessions with no gap longer than ten minutes.

    Pickups in the same ten-minute tumbling window always share a session, so each batch is
    pre-aggregated by window. A session window would instead sort all trips of the busiest zone in
    one task. The totals are merged with adjacent stored sessions, and only the partitions they start
    in (``trip_year``, ``trip_month``) are rewritten. The table is the stream's only state.
    """
    table = lake.table("gold", SESSIONS_TABLE, TRIP_MONTH)

    def merge_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        bound_exprs = (f"{PICKUP} AS {bound}_pickup" for bound in ("first", "last"))
        trip_intervals = batch_df.selectExpr(
            "PULocationID", *bound_exprs, "1L AS trips", "total_amount AS revenue"
        )
        with temporary_snapshot(
            _merged(trip_intervals, F.window("first_pickup", _SESSION_GAP))
        ) as window_totals:
            if not table.exists():
                table.append(_merge_sessions(window_totals), batch)
                return
            search_ranges = _merged(
                window_totals, F.col("first_pickup").cast("date")
            ).selectExpr(
                "PULocationID AS zone",
                f"first_pickup - INTERVAL {_SESSION_GAP} AS since",
                f"last_pickup + INTERVAL {_SESSION_GAP} AS until",
            )
            overlaps_range = F.expr(
                "PULocationID = zone AND first_pickup <= until AND last_pickup >= since"
            )
            affected_df, unaffected_df = (
                table.read().join(search_ranges, overlaps_range, how)
                for how in ("left_semi", "left_anti")
            )
            with temporary_snapshot(
                affected_df.select(window_totals.columns).union(window_totals)
            ) as intervals:
                months = distinct_months(_with_month(intervals), TRIP_MONTH)
                table.replace_months(
                    unaffected_df.unionByName(_merge_sessions(intervals)), months, batch
                )

    trips = valid_trips(bronze, lake.period).filter("PULocationID IS NOT NULL")
    return start(
        lake,
        SESSIONS_TABLE,
        trips.select("PULocationID", PICKUP, "total_amount"),
        merge_batch,
        every=every,
    )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each zone's intervals into sessions and add partition columns for the session start."""
    zone_window = Window.partitionBy("PULocationID").orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_pickup") > previous_end + F.expr(
        f"INTERVAL {_SESSION_GAP}"
    )
    session_id = F.count_if("after_pause").over(zone_window)
    sessionized_df = intervals.withColumn("after_pause", is_new_session).withColumn(
        "spell", session_id
    )
    return _with_month(_merged(sessionized_df, F.col("spell")))


def _merged(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate intervals into one row per zone and ``group_key``."""
    return (
        intervals.groupBy("PULocationID", group_key.alias("within"))
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("within")
    )


def _with_month(intervals: DataFrame) -> DataFrame:
    return intervals.selectExpr(
        "*", "year(first_pickup) AS trip_year", "month(first_pickup) AS trip_month"
    )


def _maintain_gold_table(
    lake: Lakehouse,
    table_name: str,
    aggregated_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Overwrite a gold table on each batch with the transformed output of a complete-mode aggregation.

    Each shuffle partition has a state store that is committed on every batch. The session's
    partition count is sized for the full dataset, so the query is started with one partition per
    core instead and retains that setting.
    """

    def publish_batch(batch_df: DataFrame, _: object) -> None:
        lake.publish("gold", table_name, transform(batch_df))

    num_partitions = max(lake.spark.sparkContext.defaultParallelism, _MIN_STATE_STORES)
    with setting(
        aggregated_df.sparkSession, "spark.sql.shuffle.partitions", str(num_partitions)
    ):
        return start(
            lake, table_name, aggregated_df, publish_batch, every=every, mode="complete"
        )

"""Exact and approximate analytics queries for revenue, ridership and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.estimates import counts, sketches
from farelake.marts import revenue, ridership, zones
from farelake.period import DEFAULT_PERIOD
from farelake.queries import inputs
from farelake.sources import datasets
from farelake.sources.lakehouse import Lakehouse


def avg_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total fleet revenue per month and the average across months."""
    return revenue.fleet_revenue(inputs.silver(spark, data_dir))


def net_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and average trip amount, excluding refunded charges."""
    return revenue.net_of_refunds(datasets.bronze(spark, data_dir), DEFAULT_PERIOD)


def gold_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the revenue cube by month, vendor and hour."""
    return _publish_mart(
        spark, "revenue_cube", revenue.revenue_cube(inputs.silver(spark, data_dir))
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its 7-day moving average, month-to-date total and week-over-week change."""
    return revenue.daily_trend(inputs.silver(spark, data_dir), DEFAULT_PERIOD)


def payment_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return monthly revenue by vendor and payment type."""
    mart = revenue.payment_breakdown(inputs.distinct_valid_trips(spark, data_dir))
    return _publish_mart(spark, "payment_revenue", mart)


def monthly_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and percentiles of the trip amount per month."""
    return revenue.amount_percentiles(inputs.silver(spark, data_dir))


def monthly_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of trip amounts."""
    return revenue.amount_drift(inputs.silver(spark, data_dir))


def weekday_hour_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, party sizes and average passenger count by month, weekday and hour."""
    return ridership.weekday_hour_grid(inputs.silver(spark, data_dir), DEFAULT_PERIOD)


def passengers_on_board_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of cabs and passengers in transit during each clock hour."""
    return ridership.hourly_occupancy(inputs.silver(spark, data_dir), DEFAULT_PERIOD)


def daily_peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return ridership.daily_peak_concurrency(
        inputs.silver(spark, data_dir), DEFAULT_PERIOD
    )


def zone_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return monthly trip counts and revenue per pickup zone."""
    zones_df = datasets.read(spark, data_dir, "taxi_zones")
    mart = zones.zone_revenue(inputs.distinct_valid_trips(spark, data_dir), zones_df)
    return _publish_mart(spark, "zone_revenue", mart)


def top_routes_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per district and month."""
    zones_df = datasets.read(spark, data_dir, "taxi_zones")
    return zones.top_routes(inputs.distinct_valid_trips(spark, data_dir), zones_df)


def zone_next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time from a dropoff to the next pickup in the same zone, by hour of day."""
    return zones.next_pickup_wait(inputs.valid_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank over the graph of observed trips."""
    return zones.zone_page_rank(inputs.valid_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shortest-path travel times between zones, including pairs with no direct trips."""
    return zones.shortest_travel_times(inputs.valid_trips(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate trip amount quantiles per month and for the whole period."""
    return sketches.estimate_amount_quantiles(inputs.valid_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per file month and use them to estimate monthly and cumulative distinct trips."""
    sketch_table = sketches.store_key_sketches(
        Lakehouse.sandbox(spark), datasets.bronze(spark, data_dir)
    )
    return sketches.estimate_distinct_keys(sketch_table.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter routes, each accounting for at least 0.2% of all trips."""
    return counts.heavy_hitter_routes(inputs.valid_trips(spark, data_dir))


def sampled_monthly_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly average trip amount and its standard error from a 10% sample."""
    return counts.sampled_monthly_amount(inputs.valid_trips(spark, data_dir))


def _publish_mart(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    return Lakehouse.sandbox(spark).publish("gold", name, mart).read()

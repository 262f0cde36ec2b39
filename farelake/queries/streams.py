"""Streaming queries that process all available input files and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.corrections import with_version_columns
from farelake.queries import inputs
from farelake.schemas import FILE_MONTH, PICKUP, SILVER, TRIP_MONTH
from farelake.sources import datasets
from farelake.sources.lakehouse import Lakehouse
from farelake.streaming import audit, demand, layers


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries of every layout into bronze and summarize each source file."""
    lake = Lakehouse.sandbox(spark)
    delivery_streams = [
        datasets.stream(spark, data_dir, name) for name in datasets.DELIVERIES
    ]
    layers.landing_to_bronze(lake, delivery_streams).awaitTermination()
    return (
        lake.bronze.read()
        .groupBy(*FILE_MONTH, "_source_file")
        .agg(
            F.count("*").alias("qtd"),
            F.count("airport_fee").alias("airport_fee_rows"),
            F.count("booking_fee").alias("booking_fee_rows"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver table from the bronze stream and return it."""
    lake = Lakehouse.sandbox(spark)
    layers.bronze_to_silver(lake, _bronze(spark, data_dir)).awaitTermination()
    return lake.silver.read()


def stream_gold_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly gold table from the bronze stream and return it."""
    lake = Lakehouse.sandbox(spark)
    layers.bronze_to_gold(lake, _bronze(spark, data_dir)).awaitTermination()
    return lake.monthly_amount.read()


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed corrections into the affected weekly silver partitions and return the table."""
    lake = inputs.lake_with_silver(spark, data_dir, weekly_silver=True)
    corrections_stream = datasets.stream(spark, data_dir, "trip_corrections")
    layers.corrections_to_silver(lake, corrections_stream).awaitTermination()
    return with_version_columns(lake.silver.read()).select(
        *SILVER.names, "correction_id"
    )


def stream_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed rows to the accepted or quarantine table and count them per load date."""
    lake = Lakehouse.sandbox(spark)
    layers.route_by_quality(lake, _bronze(spark, data_dir)).awaitTermination()
    return layers.summarize_routing_outcomes(lake)


def stream_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passengers and late arrivals per clock hour from the bronze stream."""
    lake = Lakehouse.sandbox(spark)
    demand.hourly_passengers(lake, _bronze(spark, data_dir)).awaitTermination()
    return lake.table("gold", demand.PASSENGERS_TABLE).read()


def stream_district_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed pickups and revenue per district over a one-hour sliding window."""
    lake = Lakehouse.sandbox(spark)
    zones_df = datasets.read(spark, data_dir, "taxi_zones")
    demand.aggregate_district_demand(
        lake, _bronze(spark, data_dir), zones_df
    ).awaitTermination()
    return lake.table("gold", demand.DISTRICTS_TABLE).read()


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed pickups per zone and return the sessions."""
    lake = Lakehouse.sandbox(spark)
    demand.sessionize_pickups(lake, _bronze(spark, data_dir)).awaitTermination()
    return lake.table("gold", demand.SESSIONS_TABLE).read().drop(*TRIP_MONTH)


def stream_trip_correction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed corrections to the streamed records they amend and return the audit trail."""
    lake = Lakehouse.sandbox(spark)
    corrections_stream = datasets.stream(spark, data_dir, "trip_corrections")
    audit.pair_corrections(
        lake, _bronze(spark, data_dir), corrections_stream
    ).awaitTermination()
    return lake.table("silver", audit.PAIRS_TABLE).read()


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.stream(spark, data_dir, "bronze_trips")

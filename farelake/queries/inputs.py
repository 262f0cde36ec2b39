"""Shared query inputs: DataFrames and sandbox lakehouses built from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import cleaning
from farelake.period import DEFAULT_PERIOD
from farelake.plans import landing as landing_jobs
from farelake.plans import silver as silver_jobs
from farelake.sources import datasets
from farelake.sources.lakehouse import Lakehouse


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the silver DataFrame from bronze without materializing it."""
    return cleaning.clean(datasets.bronze(spark, data_dir), DEFAULT_PERIOD)


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows that pass the cleaning rules and have a finite amount, including duplicates."""
    return cleaning.valid_trips(datasets.bronze(spark, data_dir), DEFAULT_PERIOD)


def distinct_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips, deduplicated on all source columns."""
    return cleaning.distinct_valid_trips(
        datasets.bronze(spark, data_dir), DEFAULT_PERIOD
    )


def lake_with_landing(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a sandbox lakehouse with the period's deliveries in its landing zone."""
    lake = Lakehouse.sandbox(spark)
    landing_jobs.fill(lake, datasets.deliveries(spark, data_dir))
    return lake


def lake_with_bronze(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a sandbox lakehouse with its bronze table seeded from the bronze dataset."""
    lake = Lakehouse.sandbox(spark)
    lake.bronze.replace(datasets.bronze(spark, data_dir))
    return lake


def lake_with_silver(spark: SparkSession, data_dir: str, **options: bool) -> Lakehouse:
    """Create a sandbox lakehouse with its silver table built from the bronze dataset."""
    lake = Lakehouse.sandbox(spark, **options)
    silver_jobs.publish(lake, datasets.bronze(spark, data_dir))
    return lake

"""Train models on trip data for prediction, scoring and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.models import anomalies, demand, trips
from farelake.period import DEFAULT_PERIOD
from farelake.queries import inputs
from farelake.sources import datasets
from farelake.sources.lakehouse import Lakehouse


def trip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the total amount of May trips with a model trained on earlier months."""
    return trips.quote_amounts(
        Lakehouse.sandbox(spark), datasets.bronze(spark, data_dir)
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of May trips with a model trained on earlier months."""
    return trips.predict_durations(
        Lakehouse.sandbox(spark), datasets.bronze(spark, data_dir)
    )


def passenger_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing passenger counts, and predict counts for May trips for comparison."""
    return trips.impute_passengers(
        Lakehouse.sandbox(spark), datasets.bronze(spark, data_dir)
    )


def generous_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score May card payments with the probability of a tip of at least 20% of the fare."""
    return trips.score_tips(Lakehouse.sandbox(spark), datasets.bronze(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast May pickups per zone and hour from earlier months."""
    zones_df = datasets.read(spark, data_dir, "taxi_zones")
    return demand.forecast(
        inputs.valid_trips(spark, data_dir), zones_df, DEFAULT_PERIOD
    )


def zone_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return demand.cluster_zones_by_hourly_profile(inputs.valid_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid trips by an anomaly score based on distance, duration and charges."""
    return anomalies.rank_anomalous_trips(
        Lakehouse.sandbox(spark), inputs.valid_trips(spark, data_dir)
    )

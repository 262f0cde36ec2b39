"""Data quality checks for deliveries, loads and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.period import DEFAULT_PERIOD
from farelake.plans import gates
from farelake.quality import files, outliers, profiles, repeats, violations
from farelake.queries import inputs
from farelake.schemas import AUDIT
from farelake.sources import datasets
from farelake.sources.lakehouse import Lakehouse


def pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected months that have not yet been loaded into bronze."""
    attempts_df = datasets.read(spark, data_dir, "fetch_attempts")
    return files.find_pending_months(
        datasets.bronze(spark, data_dir), attempts_df, DEFAULT_PERIOD
    )


def incomplete_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that must be fetched again, including partial downloads."""
    return files.find_incomplete_fetches(
        datasets.read(spark, data_dir, "fetch_attempts")
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch attempts and landed files per file month."""
    return files.summarize_fetch_reliability(
        datasets.read(spark, data_dir, "fetch_attempts")
    )


def file_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fetch log with bronze to find missing, duplicate and partial file loads."""
    attempts_df = datasets.read(spark, data_dir, "fetch_attempts")
    return files.reconcile_row_counts(datasets.bronze(spark, data_dir), attempts_df)


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, excluding files with too many invalid rows, and return the per-file results."""
    lake = Lakehouse.sandbox(spark)
    return gates.publish_from_valid_files(lake, datasets.bronze(spark, data_dir)).read()


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each delivery layout and bronze."""
    delivery_dfs = {
        name: datasets.read(spark, data_dir, name)
        for name in (*datasets.DELIVERIES, "landing_text")
    }
    bronze_df = datasets.read(spark, data_dir, "bronze_trips", declared=False)
    return profiles.detect_schema_drift(
        delivery_dfs, bronze_df.drop(*AUDIT.names).schema
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric bronze column per file month."""
    return profiles.profile_numeric_columns(datasets.bronze(spark, data_dir))


def file_month_spill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pickup months per file month and the rows that the strict file-month rule would drop."""
    return profiles.summarize_month_spillover(datasets.bronze(spark, data_dir))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than two hours in which a vendor reported no trips."""
    return profiles.find_reporting_gaps(
        datasets.bronze(spark, data_dir), DEFAULT_PERIOD
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a vendor's trip volume was abnormally low or high for the weekday."""
    return profiles.detect_volume_anomalies(
        datasets.bronze(spark, data_dir), DEFAULT_PERIOD
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations and a status for each quality check and file month."""
    return violations.build_quality_report(
        datasets.bronze(spark, data_dir), DEFAULT_PERIOD
    )


def cleaning_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts before and after cleaning, with rejected and duplicate counts."""
    return violations.summarize_cleaning(
        datasets.bronze(spark, data_dir), DEFAULT_PERIOD
    )


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cleaning rule's impact on the monthly trip count and average amount."""
    return violations.measure_rule_impact(
        datasets.bronze(spark, data_dir), DEFAULT_PERIOD
    )


def fare_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that total amounts match the sum of their fare components, per vendor and file month."""
    return violations.check_fare_components(datasets.bronze(spark, data_dir))


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, quarantine the rejected rows, and return the quarantine table."""
    lake = Lakehouse.sandbox(spark)
    return gates.publish_with_quarantine(lake, datasets.bronze(spark, data_dir)).read()


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined rows that corrections can repair and those that remain rejected."""
    quarantined_df = violations.get_rejected_rows(
        datasets.bronze(spark, data_dir), DEFAULT_PERIOD
    )
    corrections_df = datasets.read(spark, data_dir, "trip_corrections")
    return violations.summarize_repairability(
        quarantined_df, corrections_df, DEFAULT_PERIOD
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips and classify them as reloads, cross-file duplicates or near-duplicates."""
    return repeats.find_duplicate_groups(datasets.bronze(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refund and whether it has a matching original charge in bronze."""
    return repeats.match_refunds(datasets.bronze(spark, data_dir))


def resent_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate records of trips resent with timestamps a few seconds apart."""
    return repeats.cluster_near_duplicates(datasets.bronze(spark, data_dir))


def route_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose amount is abnormally high for their route."""
    return outliers.find_route_outliers(inputs.valid_trips(spark, data_dir))

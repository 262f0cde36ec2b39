"""Table maintenance: incremental loads, schema evolution, reissued months and corrections."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.concurrency import run_concurrently
from farelake.functions.numbers import finite_or_null
from farelake.functions.times import timestamp_ntz_literal
from farelake.marts import revenue
from farelake.operators import corrections
from farelake.operators.cleaning import deduplicate_trips, apply_cleaning_rules
from farelake.operators.conform import conform
from farelake.operators.frames import literal_frame, union_by_name
from farelake.period import DEFAULT_PERIOD, in_months, distinct_months, rows_per_month
from farelake.plans import bronze, gold, landing, pipeline, reissue, repair, silver
from farelake.queries import inputs
from farelake.schemas import (
    DELIVERY_COLUMNS,
    DELIVERY_MONTH,
    FILE_MONTH,
    LOADED_AT,
    REQUIRED,
    SILVER,
    TRIP_MONTH,
)
from farelake.sources import datasets
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.scratch import snapshot


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new files into bronze and return row counts per source file."""
    lake = inputs.lake_with_bronze(spark, data_dir)
    loaded_at = datetime.now(UTC).replace(tzinfo=None)
    bronze.load_new_files(lake, datasets.deliveries(spark, data_dir), loaded_at)
    return (
        lake.bronze.read()
        .groupBy(*FILE_MONTH, "_source_file")
        .agg(
            F.count("*").alias("qtd"),
            F.count("airport_fee").alias("airport_fee_rows"),
            F.bool_and(F.col(LOADED_AT) == timestamp_ntz_literal(loaded_at)).alias(
                "is_new"
            ),
        )
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deliveries with one new and one missing fee column, and aggregate both per file month."""
    lake = inputs.lake_with_bronze(spark, data_dir)
    bronze.append(lake, [datasets.read(spark, data_dir, "landing_extended")])
    fee_aggs = (
        agg_func(finite_or_null(fee_col)).alias(f"{fee_col}_{suffix}")
        for fee_col in ("booking_fee", "airport_fee")
        for suffix, agg_func in (("rows", F.count), ("sum", F.sum))
    )
    return (
        lake.bronze.read()
        .groupBy(*FILE_MONTH)
        .agg(F.count("*").alias("qtd"), *fee_aggs)
    )


def bronze_month_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the reissued file months in bronze and summarize every month of the result."""
    lake = inputs.lake_with_bronze(spark, data_dir)
    replaced_months = bronze.overwrite_months(
        lake, datasets.read(spark, data_dir, "landing_reissue")
    )
    return (
        lake.bronze.read()
        .groupBy(*FILE_MONTH)
        .agg(
            F.count("*").alias("qtd"),
            F.count_distinct("_source_file").alias("files"),
            F.sum(finite_or_null("total_amount")).alias("amount_sum"),
        )
        .withColumn("replaced", in_months(FILE_MONTH, replaced_months))
    )


def medallion_monthly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process bronze file months sequentially and report the state of silver after each run."""
    lake = Lakehouse.sandbox(spark)
    bronze_df = datasets.bronze(spark, data_dir)
    reports = [
        pipeline.run_file_month(lake, bronze_df, month)
        for month in distinct_months(bronze_df, FILE_MONTH)
    ]
    return (
        union_by_name(reports)
        if reports
        else literal_frame(spark, [], pipeline.RUN_REPORT_SCHEMA)
    )


def medallion_amended_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after a full run, a reissue and its monthly runs, corrections, and a full rebuild."""
    lake = Lakehouse.sandbox(spark)
    column_mapping = dict(
        zip(("_source_file", *FILE_MONTH), DELIVERY_COLUMNS, strict=True)
    )
    landing.fill(
        lake,
        [
            datasets.bronze(spark, data_dir)
            .drop(LOADED_AT)
            .withColumnsRenamed(column_mapping)
        ],
    )
    reissue_df = datasets.read(spark, data_dir, "landing_reissue")

    pipeline.run_layers(lake)
    reissue.apply(lake, reissue_df)
    for month in distinct_months(reissue_df, DELIVERY_MONTH):
        pipeline.run_month(lake, month)
    pipeline.apply_corrections(lake, datasets.read(spark, data_dir, "trip_corrections"))
    pipeline.run_layers(lake)
    return corrections.with_version_columns(lake.silver.read()).select(
        *SILVER.names, "correction_id"
    )


def silver_append_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert delivered trips not yet in silver and report existing and inserted row counts per month."""
    lake = inputs.lake_with_silver(spark, data_dir)
    counts_before = rows_per_month(lake.silver.read(), TRIP_MONTH)
    incoming_df = apply_cleaning_rules(
        conform(datasets.deliveries(spark, data_dir), REQUIRED), lake.period
    )
    incoming_counts, _ = run_concurrently(
        spark,
        partial(rows_per_month, deduplicate_trips(incoming_df), TRIP_MONTH),
        partial(silver.add_trips, lake, incoming_df),
    )
    report_rows = []
    for month, total in rows_per_month(lake.silver.read(), TRIP_MONTH).items():
        inserted = total - counts_before.get(month, 0)
        report_rows.append(
            (
                *month,
                total - inserted,
                incoming_counts.get(month, 0) - inserted,
                inserted,
                total,
            )
        )
    schema = (
        "trip_year INT, trip_month INT, rows_before BIGINT, already_there BIGINT, "
        "inserted BIGINT, rows_after BIGINT"
    )
    return literal_frame(spark, report_rows, schema)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deliveries to silver, compact small files, and report monthly file counts before and after."""
    lake = inputs.lake_with_silver(spark, data_dir)
    silver.add_trips(
        lake,
        apply_cleaning_rules(
            conform(datasets.deliveries(spark, data_dir), REQUIRED), lake.period
        ),
    )
    before_df = snapshot(
        lake.silver.file_sizes().selectExpr(*TRIP_MONTH, "files AS files_before")
    )
    silver.compact(lake)
    after_df = lake.silver.file_sizes().join(before_df, list(TRIP_MONTH))
    return after_df.selectExpr(
        *TRIP_MONTH, "qtd", "files_before", "files AS files_after"
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into silver by trip key and return the updated table."""
    lake = inputs.lake_with_silver(spark, data_dir)
    corrections_df = datasets.read(spark, data_dir, "trip_corrections")
    silver.merge_corrections(
        lake, corrections.filter_valid_corrections(corrections_df, lake.period)
    )
    return corrections.with_version_columns(lake.silver.read()).select(
        *SILVER.names, "correction_id"
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the corrections would change the monthly trip count and average amount."""
    corrections_df = datasets.read(spark, data_dir, "trip_corrections")
    return corrections.preview_merge_impact(
        inputs.silver(spark, data_dir), corrections_df, DEFAULT_PERIOD
    )


def trip_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every corrected version of each trip with its validity interval (SCD Type 2)."""
    return corrections.build_version_history(
        datasets.read(spark, data_dir, "trip_corrections"), DEFAULT_PERIOD
    )


def silver_month_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the silver months affected by the reissue and return the updated table."""
    lake = inputs.lake_with_silver(spark, data_dir)
    reissue_df = datasets.read(spark, data_dir, "landing_reissue")
    reissue.reprocess_silver(lake, datasets.bronze(spark, data_dir), reissue_df)
    return lake.silver.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the gold months affected by the reissue and return current and previous metrics."""
    lake = inputs.lake_with_silver(spark, data_dir)
    gold.publish(lake)
    previous_df = snapshot(
        lake.monthly_amount.read().toDF(*TRIP_MONTH, "previous_media", "previous_qtd")
    )
    reissue_df = datasets.read(spark, data_dir, "landing_reissue")
    gold.refresh(
        lake,
        reissue.reprocess_silver(lake, datasets.bronze(spark, data_dir), reissue_df),
    )
    return lake.monthly_amount.read().join(previous_df, list(TRIP_MONTH), "left")


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that the reissue inserts into or deletes from silver."""
    reissue_df = datasets.read(spark, data_dir, "landing_reissue")
    return reissue.Reissue(
        datasets.bronze(spark, data_dir), reissue_df, DEFAULT_PERIOD
    ).silver_changes()


def stale_layer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each month of the silver and gold tables for staleness against post-reissue bronze."""
    lake = inputs.lake_with_silver(spark, data_dir)
    gold.publish(lake)
    reissue_df = datasets.read(spark, data_dir, "landing_reissue")
    reissue_plan = reissue.Reissue(
        datasets.bronze(spark, data_dir), reissue_df, lake.period
    )
    return repair.check(lake, reissue_plan.bronze_after)


def gold_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trip count and average amount as of each load date."""
    return revenue.monthly_stats_by_load_day(
        datasets.bronze(spark, data_dir), DEFAULT_PERIOD
    )


def month_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag after each month's end to show when its metrics become reliable."""
    return revenue.load_completion_lag(datasets.bronze(spark, data_dir), DEFAULT_PERIOD)

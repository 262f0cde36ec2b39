"""Full loads of the medallion layers and the standard reporting queries on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import rules
from farelake.marts import questions
from farelake.operators import cleaning, conform
from farelake.operators.frames import literal_frame
from farelake.period import DEFAULT_PERIOD, distinct_months, rows_per_month
from farelake.plans import bronze, fetch, gold, landing, pipeline, silver
from farelake.quality import files, profiles
from farelake.queries import inputs
from farelake.schemas import DELIVERY_MONTH, EXTENDED_SOURCE, LOADED_AT, TRIP_MONTH
from farelake.sources import datasets
from farelake.sources.lakehouse import (
    HOURLY_PASSENGERS_TABLE,
    MONTHLY_AMOUNT_TABLE,
    TRIPS_TABLE,
    Lakehouse,
)

_MAY = questions.get_may_month(DEFAULT_PERIOD)


def landing_file_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch source files over successive runs, load them, and report attempts and row counts per file."""
    lake = Lakehouse.sandbox(spark)
    versions_df = datasets.read(spark, data_dir, "source_files")
    for run in range(1, (versions_df.agg(F.max("from_run")).first()[0] or 1) + 1):
        fetch_log = fetch.fetch(lake, fetch.get_versions_as_of_run(versions_df, run))
    file_status_df = bronze.load_valid_files(
        lake, distinct_months(versions_df, DELIVERY_MONTH)
    )

    source_files_df = (
        versions_df.select("url", *DELIVERY_MONTH)
        .distinct()
        .withColumn("file_path", fetch.landing_path(lake))
    )
    loads_df = files.reconcile_row_counts(lake.bronze.read(), fetch_log.read()).select(
        "file_path", "attempts", "loaded_rows"
    )
    return (
        source_files_df.join(loads_df, "file_path")
        .join(file_status_df.select("file_path", "status"), "file_path", "left")
        .fillna({"status": "not_landed"})
        .drop("file_path")
    )


def landing_zone_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty landing zone, then rerun to show that months already written are skipped."""
    lake = Lakehouse.sandbox(spark)
    deliveries = datasets.deliveries(spark, data_dir)
    report_rows = []
    for run in (1, 2):
        actions = landing.fill(lake, deliveries)
        landed_counts = rows_per_month(lake.landing.rows(lake.period), DELIVERY_MONTH)
        report_rows += [
            (run, *month, action, landed_counts.get(month, 0))
            for month, action in actions.items()
        ]
    schema = "run INT, file_year INT, file_month INT, action STRING, landed_rows BIGINT"
    return literal_frame(spark, report_rows, schema)


def conformed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries of every layout conformed to the bronze schema, with lineage columns."""
    return conform.to_bronze(
        datasets.deliveries(spark, data_dir), EXTENDED_SOURCE
    ).drop(LOADED_AT)


def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the period's deliveries, load the files into bronze, and return the bronze table."""
    lake = inputs.lake_with_landing(spark, data_dir)
    bronze.load(lake)
    return lake.bronze.read()


def bronze_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per file month, the standard post-load check."""
    return bronze.month_counts(datasets.bronze(spark, data_dir))


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every bronze row to the silver schema and add a pass/fail flag per cleaning rule."""
    conditions = rules.cleaning_rules(DEFAULT_PERIOD)
    rule_flags = (
        condition.eqNullSafe(True).alias(f"{name}_ok")
        for name, condition in conditions.items()
    )
    return cleaning.with_calendar(
        cleaning.cast_required_columns(datasets.bronze(spark, data_dir), *rule_flags)
    )


def text_landing_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text deliveries into silver types and report the values that failed to parse."""
    return cleaning.parse_text_columns(
        datasets.read(spark, data_dir, "landing_text"), "file_path"
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, clean and deduplicate bronze into silver, and return the silver table."""
    lake = Lakehouse.sandbox(spark)
    silver.build(lake, datasets.bronze(spark, data_dir))
    return lake.silver.read()


def silver_managed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver as a managed table and return its row counts per month."""
    lake = Lakehouse.sandbox(spark, managed_silver=True)
    silver.publish(lake, datasets.bronze(spark, data_dir))
    return silver.count_rows_by_month(lake.silver.read())


def silver_strict_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver, keeping only trips whose pickup month matches their file month."""
    return cleaning.clean(
        datasets.bronze(spark, data_dir), DEFAULT_PERIOD, strict_file_month=True
    )


def silver_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the wide silver table with all source columns."""
    lake = Lakehouse.sandbox(spark)
    return silver.publish_all_columns(lake, datasets.bronze(spark, data_dir)).read()


def dedup_by_trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on vendor, pickup time and dropoff time, keeping the most recently loaded record."""
    return cleaning.latest_per_trip(datasets.bronze(spark, data_dir), DEFAULT_PERIOD)


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest trips in silver."""
    return questions.preview(inputs.silver(spark, data_dir))


def gold_monthly_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the monthly average trip amount as a temp view and publish it as a gold table."""
    lake = Lakehouse.sandbox(spark)
    trips_df = inputs.silver(spark, data_dir)
    questions.monthly_amount_sql(trips_df).createOrReplaceTempView(MONTHLY_AMOUNT_TABLE)
    gold.publish_monthly_amount(lake, trips_df)
    return lake.monthly_amount.read().orderBy(*TRIP_MONTH)


def gold_hourly_avg_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register May's average passenger count by hour of day as a temp view and publish it as a gold table."""
    lake = Lakehouse.sandbox(spark)
    trips_df = inputs.silver(spark, data_dir)
    questions.hourly_passengers_sql(
        trips_df, _MAY, stored=False
    ).createOrReplaceTempView(HOURLY_PASSENGERS_TABLE)
    gold.publish_hourly_passengers(lake, trips_df, stored=False)
    return lake.hourly_passengers.read().orderBy("trip_hour")


def monthly_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average trip amount and trip count per month without writing a table."""
    return questions.monthly_amount(inputs.silver(spark, data_dir)).orderBy(*TRIP_MONTH)


def hourly_avg_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return May's average passenger count and trip count by hour of day without writing a table."""
    hourly_df = questions.hourly_passengers(
        inputs.silver(spark, data_dir), _MAY, stored=False
    )
    return hourly_df.orderBy("trip_hour")


def monthly_avg_amount_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average trip amount per month using Spark SQL on a silver view."""
    monthly_df = questions.monthly_amount_sql(inputs.silver(spark, data_dir))
    return monthly_df.select(
        *TRIP_MONTH, F.col("media_total_amount").alias("avg_total_amount")
    )


def hourly_avg_passengers_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute May's average passenger count by hour of day using Spark SQL on a silver view."""
    hourly_df = questions.hourly_passengers_sql(
        inputs.silver(spark, data_dir), _MAY, stored=False
    )
    return hourly_df.select(
        "trip_hour", F.col("media_passenger_count").alias("avg_passenger_count")
    )


def catalog_column_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold, and return the catalog metadata for their columns."""
    lake = inputs.lake_with_silver(spark, data_dir)
    gold.publish(lake)
    return profiles.describe_catalog_columns(
        {
            "silver": lake.silver,
            "gold_month": lake.monthly_amount,
            "gold_hour": lake.hourly_passengers,
        }
    )


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from landing to gold and return the union of both gold tables."""
    landing_lake = inputs.lake_with_landing(spark, data_dir)
    period = landing_lake.period
    lake = pipeline.run(
        spark,
        str(landing_lake.root),
        period.year,
        period.months,
        suffix=landing_lake.suffix,
    )
    monthly_df = lake.monthly_amount.read().selectExpr(
        "'amount_by_month'", "trip_month", "media_total_amount", "qtd_corridas"
    )
    hourly_df = lake.hourly_passengers.read().selectExpr("'passengers_by_hour'", "*")
    return monthly_df.union(hourly_df).toDF(
        "mart", "bucket", "mean_value", "qtd_corridas"
    )


def medallion_sql_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers with managed silver and the strict file-month rule, then query them as a downstream job."""
    landing_lake = inputs.lake_with_landing(spark, data_dir)
    root = str(landing_lake.root)
    period = landing_lake.period
    options = {
        "suffix": landing_lake.suffix,
        "managed_silver": True,
        "strict_file_month": True,
    }
    pipeline.run(spark, root, period.year, period.months, **options)

    # No database in the catalog has this suffix, so the tables are discovered from the directory alone.
    downstream_suffix = f"{landing_lake.suffix}_later"
    Lakehouse(spark, root, suffix=downstream_suffix).register()
    return spark.sql(f"""
        SELECT 'bronze' AS layer, _month AS bucket, count(*) AS qtd, double(NULL) AS mean_value
        FROM bronze{downstream_suffix}.{TRIPS_TABLE} GROUP BY _month
        UNION ALL
        SELECT 'silver', trip_month, count(*), NULL FROM silver{downstream_suffix}.{TRIPS_TABLE} GROUP BY trip_month
        UNION ALL
        SELECT 'gold_month', trip_month, qtd_corridas, media_total_amount FROM gold{downstream_suffix}.{MONTHLY_AMOUNT_TABLE}
        UNION ALL
        SELECT 'gold_hour', trip_hour, qtd_corridas, media_passenger_count
        FROM gold{downstream_suffix}.{HOURLY_PASSENGERS_TABLE}
    """)

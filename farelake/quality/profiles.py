"""Profiling of source and stored data: schema drift, column statistics, volumes and catalog metadata."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from farelake.concurrency import run_concurrently
from farelake.functions import rules
from farelake.functions.numbers import finite_or_null, is_finite
from farelake.functions.quoting import quoted
from farelake.functions.times import seconds_between
from farelake.operators.cleaning import with_calendar
from farelake.operators.frames import literal_frame, union_by_name
from farelake.operators.joins import join_null_safe, possible_matches
from farelake.period import Period
from farelake.schemas import (
    DELIVERY_COLUMNS,
    FILE_MONTH,
    PICKUP,
    SOURCE,
    TRIP_KEY,
    TRIP_MONTH,
)
from farelake.sources.scratch import snapshot
from farelake.sources.tables import Table


def detect_schema_drift(
    layouts: Mapping[str, DataFrame], expected_schema: StructType = SOURCE
) -> DataFrame:
    """Compare each layout with the expected bronze schema and count non-null values per column."""
    expected_fields = {field.name.lower(): field for field in expected_schema}
    comparisons, non_null_counts = [], []
    for layout, df in layouts.items():
        actual_fields = {
            f.name.lower(): f for f in df.schema if f.name not in DELIVERY_COLUMNS
        }
        comparisons += [
            (
                layout,
                name,
                *_compare_fields(actual_fields.get(name), expected_fields.get(name)),
            )
            for name in expected_fields | actual_fields
        ]
        counts_sql = ", ".join(
            f"count({quoted(field.name)})" for field in actual_fields.values()
        )
        non_null_counts.append(
            df.select(
                F.lit(layout).alias("layout"),
                F.expr(f"array({counts_sql})").alias("counts"),
            )
            .withColumn("names", F.lit(list(actual_fields)))
            .selectExpr(
                "layout",
                "inline(arrays_zip(names, counts)) AS (column_name, filled_rows)",
            )
        )
    schema_diff = literal_frame(
        non_null_counts[0].sparkSession,
        comparisons,
        "layout STRING, column_name STRING, found_name STRING, found_type STRING, "
        "expected_type STRING, status STRING",
    )
    return schema_diff.join(
        union_by_name(non_null_counts), ["layout", "column_name"], "left"
    ).fillna(0, ["filled_rows"])


def _compare_fields(
    actual: StructField | None, expected: StructField | None
) -> tuple[str | None, ...]:
    """Return a column's actual name, actual type, expected type and drift status."""
    actual_type, expected_type = (
        f and f.dataType.simpleString().upper() for f in (actual, expected)
    )
    if actual is None:
        return None, None, expected_type, "missing"
    if expected is None:
        status = "added"
    elif actual_type != expected_type:
        status = "retyped"
    else:
        status = "same" if actual.name == expected.name else "respelled"
    return actual.name, actual_type, expected_type, status


def profile_numeric_columns(bronze: DataFrame) -> DataFrame:
    """Compute null, non-finite and distinct counts, range and mean per numeric column and file month.

    All columns are profiled in one scan. Values are pre-aggregated before the shuffle and hash
    partitioned, so exact distinct counts never send a whole column to a single task.
    """
    numeric_columns = [
        field.name for field in SOURCE if isinstance(field.dataType, NumericType)
    ]
    casts_sql = ", ".join(f"double({name})" for name in numeric_columns)
    value_counts = (
        bronze.selectExpr(
            *FILE_MONTH, f"posexplode(array({casts_sql})) AS (position, value)"
        )
        .groupBy(*FILE_MONTH, "position", "value")
        .count()
    )
    finite_value = finite_or_null("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    finite_rows = count_rows_where(is_finite("value"))
    profile = value_counts.groupBy(*FILE_MONTH, "position").agg(
        F.lit(numeric_columns)[F.col("position")].alias("column_name"),
        count_rows_where(F.isnull("value")).alias("null_rows"),
        count_rows_where(~is_finite("value")).alias("non_finite_rows"),
        finite_rows.alias("finite_rows"),
        count_rows_where(finite_value < 0).alias("negative_rows"),
        F.count(finite_value).alias("distinct_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.try_divide(F.sum(finite_value * F.col("count")), finite_rows).alias(
            "mean_value"
        ),
    )
    return profile.drop("position")


def summarize_month_spillover(bronze: DataFrame) -> DataFrame:
    """Count rows per file month and pickup month, and spillover rows absent from their own month's files.

    The trip key is nulled before counting for rows whose pickup month matches their file month, so
    only spillover rows and the few other rows that may share a key with them are shuffled.
    """
    month_columns = (*FILE_MONTH, *TRIP_MONTH)
    trips = with_calendar(bronze.filter(F.isnotnull(PICKUP))).withColumn(
        "home", rules.in_own_file_month()
    )
    masked_key_columns = (
        F.expr(f"if(home, NULL, {name}) AS {name}") for name in TRIP_KEY
    )
    counts = snapshot(
        trips.groupBy(*month_columns, "home", *masked_key_columns).count()
    )
    spillover_keys = counts.filter("NOT home").select(*TRIP_KEY)
    in_month_keys = possible_matches(
        trips.filter("home").select(*TRIP_KEY), spillover_keys, spillover_keys.count()
    ).distinct()
    return (
        join_null_safe(
            counts, in_month_keys.withColumn("also_home", F.lit(True)), TRIP_KEY, "left"
        )
        .groupBy(*month_columns)
        .agg(
            F.expr("(trip_year - _year) * 12 + trip_month - _month").alias(
                "month_offset"
            ),
            F.sum("count").alias("qtd"),
            F.expr("sum(if(NOT home AND also_home IS NULL, count, 0))").alias(
                "only_stray"
            ),
        )
    )


def find_reporting_gaps(
    bronze: DataFrame, period: Period, min_gap: str = "2 hours"
) -> DataFrame:
    """Find gaps longer than ``min_gap`` between a vendor's consecutive pickups.

    Pickups are grouped into time buckets of that length. No gap fits inside a bucket, so only each
    bucket's first and last pickup are needed, and high-volume vendors do not skew the window.
    """
    buckets = (
        bronze.filter(F.isnotnull("VendorID") & period.contains(PICKUP))
        .groupBy("VendorID", F.window(PICKUP, min_gap))
        .agg(F.min(PICKUP).alias("gap_end"), F.max(PICKUP).alias("last"))
    )
    return (
        buckets.withColumn(
            "gap_start",
            F.lag("last").over(Window.partitionBy("VendorID").orderBy("last")),
        )
        .filter(f"gap_end > gap_start + INTERVAL {min_gap}")
        .select("VendorID", "gap_start", "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def detect_volume_anomalies(
    bronze: DataFrame, period: Period, max_deviations: float = 5.0
) -> DataFrame:
    """Find days when a vendor's row count is far from its median for that weekday.

    Gap detection only finds complete outages; this also finds partial and duplicate loads. A day is
    flagged when it deviates by more than ``max_deviations`` times the larger of the vendor's median
    absolute deviation over all days and the Poisson noise (about the square root of the baseline).
    """
    # Each vendor's map has at most one entry per day of the period.
    daily_counts_by_vendor = (
        bronze.filter(F.isnotnull("VendorID") & period.contains(PICKUP))
        .groupBy("VendorID", F.to_date(PICKUP).alias("day"))
        .count()
        .groupBy("VendorID")
        .agg(F.expr("map_from_entries(collect_list((day, count))) AS per_day"))
    )
    dates = F.sequence(F.lit(period.start.date()), F.lit(period.end.date()))
    weekday_window = Window.partitionBy("VendorID", F.weekday("trip_date"))
    baseline = F.col("usual_trips")
    abs_deviation = F.abs(F.col("trips") - baseline)
    typical_deviation = F.greatest(
        F.percentile(abs_deviation, 0.5).over(Window.partitionBy("VendorID")),
        F.sqrt(baseline + 1),
    )
    return (
        daily_counts_by_vendor.withColumn("trip_date", F.explode(dates))
        .filter(period.contains("trip_date"))
        .selectExpr("VendorID", "trip_date", "coalesce(per_day[trip_date], 0) AS trips")
        .withColumn("usual_trips", F.percentile("trips", 0.5).over(weekday_window))
        .withColumn("tolerance", max_deviations * typical_deviation)
        .filter(abs_deviation > F.col("tolerance"))
        .selectExpr("*", "if(trips < usual_trips, 'shortfall', 'surplus') AS kind")
    )


def describe_catalog_columns(tables: Mapping[str, Table]) -> DataFrame:
    """Return catalog metadata for each column of ``tables``, along with its table's row count."""
    spark = next(iter(tables.values())).spark
    counts = run_concurrently(spark, *(table.read().count for table in tables.values()))
    counts_by_role = dict(zip(tables, counts, strict=True))
    return literal_frame(
        spark,
        (
            (
                role,
                column.name.lower(),
                column.isPartition,
                counts_by_role[role],
                column.description,
            )
            for role, table in tables.items()
            for column in spark.catalog.listColumns(table.name)
        ),
        "table_role STRING, column_name STRING, is_partition BOOLEAN, table_rows BIGINT, "
        "column_comment STRING",
    )

"""Bronze-to-silver transformations: type casting, cleaning rules and deduplication.

Rows are filtered before casting and deduplicated before the calendar columns are added, so the
single shuffle carries only valid rows with five columns. Deduplication is an aggregation, so any
number of duplicates within a task are combined map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import rules
from farelake.functions.casts import cast_column
from farelake.functions.numbers import is_finite
from farelake.operators.conform import conformed_columns
from farelake.period import Period
from farelake.schemas import LOADED_AT, PICKUP, REQUIRED, SOURCE, TRIP_KEY, TRIP_MONTH


def cast_required_columns(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the five required columns cast to their silver types, followed by ``extra_columns``."""
    return df.select(*conformed_columns(df.schema, REQUIRED), *extra_columns)


def parse_text_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the required columns from strings, listing those that fail to parse in ``bad_columns``."""
    fields_by_name = {field.name.lower(): field for field in df.schema}
    parsed_columns = conformed_columns(df.schema, REQUIRED)
    parse_failures = [
        F.when(value.isNull() & (F.trim(fields_by_name[name.lower()].name) != ""), name)
        for name, value in zip(REQUIRED.names, map(_as_column, parsed_columns))
    ]
    return df.select(
        *extra_columns,
        *parsed_columns,
        F.concat_ws(",", *parse_failures).alias("bad_columns"),
    )


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add the pickup's year, month and hour of day."""
    return trips.selectExpr(
        "*",
        f"year({PICKUP}) AS trip_year",
        f"month({PICKUP}) AS trip_month",
        f"hour({PICKUP}) AS trip_hour",
    )


def sort_by_pickup(
    trips: DataFrame, partition_columns: Sequence[str] = TRIP_MONTH
) -> DataFrame:
    """Sort trips by pickup time within each output file, so date-range scans can skip pages."""
    return trips.sortWithinPartitions(*partition_columns, PICKUP)


def apply_cleaning_rules(
    df: DataFrame, period: Period, *extra_columns: Column | str
) -> DataFrame:
    """Filter by all cleaning rules and cast to silver types, keeping duplicates. Supports streaming."""
    return cast_required_columns(df.filter(rules.passes_rules(period)), *extra_columns)


def deduplicate_trips(typed_trips: DataFrame) -> DataFrame:
    """Deduplicate typed trips on the required columns and return them in the silver schema."""
    return with_calendar(typed_trips.select(REQUIRED.names).distinct())


def clean(
    bronze: DataFrame, period: Period, *, strict_file_month: bool = False
) -> DataFrame:
    """Build silver from the trips that pass cleaning, deduplicated across all source files.

    With ``strict_file_month``, keep only rows whose pickup month matches their file's month.
    """
    if strict_file_month:
        bronze = bronze.filter(rules.in_own_file_month())
    return deduplicate_trips(apply_cleaning_rules(bronze, period))


def clean_all_columns(bronze: DataFrame, period: Period) -> DataFrame:
    """Build silver with all source columns, deduplicating on all of them."""
    casts = {
        field.name: cast_column(
            field.name, bronze.schema[field.name].dataType, field.dataType
        )
        for field in REQUIRED
    }
    typed_trips = (
        bronze.filter(rules.passes_rules(period))
        .select(SOURCE.names)
        .withColumns(casts)
    )
    return with_calendar(typed_trips.distinct())


def latest_per_trip(bronze: DataFrame, period: Period) -> DataFrame:
    """Return the last loaded valid record per trip key; ties go to the highest amount, then passenger count."""
    latest_record = F.max(F.struct(LOADED_AT, "total_amount", "passenger_count")).alias(
        "kept"
    )
    return (
        apply_cleaning_rules(bronze, period, LOADED_AT)
        .groupBy(*TRIP_KEY)
        .agg(latest_record, F.count("*").alias("records"))
        .select(*TRIP_KEY, "kept.*", "records")
        .select(*REQUIRED.names, LOADED_AT, "records")
    )


def valid_trips(bronze: DataFrame, period: Period) -> DataFrame:
    """Return the bronze rows that pass cleaning and have a finite amount.

    Intended for analyses that need columns not in silver. Keeps duplicates. Supports streaming.
    """
    return bronze.filter(rules.passes_rules(period) & is_finite("total_amount"))


def distinct_valid_trips(bronze: DataFrame, period: Period) -> DataFrame:
    """Deduplicate valid trips on all source columns and add the calendar columns."""
    return with_calendar(valid_trips(bronze, period).select(SOURCE.names).distinct())


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value

"""Trip corrections: select the latest version, upsert it into silver and build version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.numbers import finite_or_null
from farelake.operators.cleaning import apply_cleaning_rules, with_calendar
from farelake.operators.joins import join_null_safe, join_spread, anti_join_keys
from farelake.operators.ordered import with_position_and_next
from farelake.period import Period
from farelake.schemas import REQUIRED, SILVER, TRIP_KEY, TRIP_MONTH
from farelake.sources.scratch import snapshot

# Sort key for a trip's corrections; the highest value is the current version.
VERSION_COLUMNS = ("issued_at", "correction_id")


def filter_valid_corrections(corrections: DataFrame, period: Period) -> DataFrame:
    """Return the corrections that pass the cleaning rules, cast to silver types. Supports streaming."""
    return apply_cleaning_rules(corrections, period, *VERSION_COLUMNS)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per trip key as a versioned silver row. Expects validated input."""
    latest_record = F.max(
        F.struct(*VERSION_COLUMNS, "passenger_count", "total_amount")
    ).alias("winner")
    latest_corrections = (
        corrections.groupBy(*TRIP_KEY).agg(latest_record).select(*TRIP_KEY, "winner.*")
    )
    return with_calendar(latest_corrections).select(*SILVER.names, *VERSION_COLUMNS)


def with_version_columns(silver: DataFrame) -> DataFrame:
    """Add the two version columns to silver if missing. They are null until a correction is applied."""
    if "correction_id" in silver.columns:
        return silver
    return silver.selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_NTZ) AS issued_at",
        "CAST(NULL AS BIGINT) AS correction_id",
    )


def get_pending_corrections(corrections: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the latest validated correction per trip key, unless silver has that version or a newer one."""
    applied = with_version_columns(silver).filter("correction_id IS NOT NULL")
    applied = applied.select(*TRIP_KEY, F.struct(*VERSION_COLUMNS).alias("_applied"))
    return (
        join_null_safe(get_latest_corrections(corrections), applied, TRIP_KEY, "left")
        .filter(
            F.col("_applied").isNull()
            | (F.struct(*VERSION_COLUMNS) > F.col("_applied"))
        )
        .drop("_applied")
    )


def upsert(
    silver: DataFrame, updates: DataFrame, *, like: DataFrame | None = None
) -> DataFrame:
    """Upsert materialised ``updates`` (one per trip key) into silver, replacing all matching rows.

    If ``silver`` is not yet materialised, pass a stored version as ``like`` for hot key detection.
    """
    unchanged = anti_join_keys(silver, updates.select(*TRIP_KEY), like=like)
    return unchanged.unionByName(updates, allowMissingColumns=True)


def preview_merge_impact(
    silver: DataFrame, corrections: DataFrame, period: Period
) -> DataFrame:
    """Dry-run the merge, returning monthly trip counts and mean finite amounts before and after."""
    updates = snapshot(
        get_pending_corrections(filter_valid_corrections(corrections, period), silver)
    )
    existing = join_spread(
        silver, updates.selectExpr(*TRIP_KEY, "true AS replaced"), TRIP_KEY, "left"
    )
    df = existing.selectExpr(
        *TRIP_MONTH, "total_amount", "true AS before", "replaced IS NULL AS after"
    )
    df = df.union(updates.selectExpr(*TRIP_MONTH, "total_amount", "false", "true"))
    exists_before = F.col("before")
    exists_after = F.col("after")
    return df.groupBy(*TRIP_MONTH).agg(
        F.count_if(exists_before).alias("trips_before"),
        F.count_if(~exists_after).alias("replaced_trips"),
        F.count_if(~exists_before).alias("corrected_trips"),
        F.count_if(exists_after).alias("trips_after"),
        F.avg(F.when(exists_before, finite_or_null("total_amount"))).alias(
            "avg_amount_before"
        ),
        F.avg(F.when(exists_after, finite_or_null("total_amount"))).alias(
            "avg_amount_after"
        ),
    )


def build_version_history(corrections: DataFrame, period: Period) -> DataFrame:
    """Build an SCD Type 2 history with a version and validity interval for each valid correction."""
    valid_corrections = filter_valid_corrections(corrections, period).distinct()
    return with_position_and_next(
        valid_corrections, TRIP_KEY, VERSION_COLUMNS, next_of="issued_at"
    ).selectExpr(
        "correction_id",
        *REQUIRED.names,
        "CAST(position AS INT) AS version",
        "issued_at AS valid_from",
        "next_value AS valid_to",
        "next_value IS NULL AS is_current",
    )

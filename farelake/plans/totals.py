"""Incremental silver aggregates whose cost scales with new files rather than table size.

Silver files are immutable and rewrites get new names, so each file is aggregated only once. Totals
over the current files stay correct regardless of which job wrote them or was interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.frames import literal_frame
from farelake.schemas import TRIP_MONTH, TRIP_WEEK
from farelake.sources.lakehouse import Lakehouse

TOTALS_TABLE = "file_totals"

_FILE_KEY = [*TRIP_MONTH, "file_name"]
_WRITTEN_AT = "_metadata.file_modification_time"
_FILES_SCHEMA = "trip_year INT, trip_month INT, file_name STRING, written_at BIGINT"
_HOURLY_TOTALS_SCHEMA = (
    "trip_year INT, trip_month INT, trip_hour INT, trips BIGINT, passengers BIGINT, revenue DOUBLE, "
    "added BIGINT"
)


def snapshot_silver_files(lake: Lakehouse) -> DataFrame:
    """List the current silver files. The listing is eager, so files written later are excluded."""
    if lake.silver.exists():
        # Reading the table recovers the files of any interrupted write.
        lake.silver.read()
        if lake.silver.months():
            return _list_silver_files(lake)
    return literal_frame(lake.spark, [], _FILES_SCHEMA)


def get_hourly_totals(
    lake: Lakehouse, previous_files: DataFrame | None = None
) -> DataFrame:
    """Return silver's ``trips``, ``passengers`` and ``revenue`` per month and hour of day.

    ``added`` counts the trips appended since ``previous_files``, a result of
    :func:`snapshot_silver_files`. Without a snapshot, it counts all trips.
    """
    totals_table = lake.table("silver", TOTALS_TABLE)
    silver = lake.silver.read()
    if not lake.silver.months():
        return literal_frame(lake.spark, [], _HOURLY_TOTALS_SCHEMA)
    current_files = _list_silver_files(lake)

    if not totals_table.exists():
        totals_table.append(_aggregate_by_file(silver))
    else:
        # A modification time cutoff lets the scan skip processed files without listing their names.
        existing_totals = totals_table.read()
        time_bounds = current_files.join(existing_totals, _FILE_KEY, "left").selectExpr(
            "min(written_at) FILTER (WHERE trips IS NULL)",
            "max(written_at) FILTER (WHERE trips IS NOT NULL)",
        )
        earliest_pending, latest_processed = time_bounds.first()
        if earliest_pending is not None:
            new_totals = _aggregate_by_file(
                silver.filter(
                    F.col(_WRITTEN_AT) >= F.timestamp_micros(F.lit(earliest_pending))
                )
            )
            if latest_processed is not None and latest_processed >= earliest_pending:
                new_totals = new_totals.join(existing_totals, _FILE_KEY, "left_anti")
            totals_table.append(new_totals)

    file_listing = current_files.selectExpr(*_FILE_KEY, "true AS is_current")
    if previous_files is not None:
        file_listing = file_listing.union(
            previous_files.selectExpr(*_FILE_KEY, "false")
        )
    if lake.silver.month_columns == TRIP_WEEK:
        # Week partitions of a month may share a file name; such files were aggregated together.
        file_listing = file_listing.distinct()
    sums = (
        F.expr(f"sum({name}) FILTER (WHERE is_current)")
        for name in ("trips", "passengers", "revenue")
    )
    added_trips = F.expr("sum(if(is_current, trips, -trips))")
    hourly_totals = (
        totals_table.read()
        .join(file_listing, _FILE_KEY)
        .groupBy(*TRIP_MONTH, "trip_hour")
        .agg(*sums, added_trips)
    )
    return literal_frame(
        lake.spark, hourly_totals.collect(), _HOURLY_TOTALS_SCHEMA
    ).coalesce(1)


def _list_silver_files(lake: Lakehouse) -> DataFrame:
    files = lake.spark.read.load(
        str(lake.silver.folder), "binaryFile", pathGlobFilter="*.parquet"
    )
    return files.select(
        *TRIP_MONTH,
        "_metadata.file_name",
        F.unix_micros(_WRITTEN_AT).alias("written_at"),
    )


def _aggregate_by_file(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*TRIP_MONTH, "_metadata.file_name", "trip_hour").agg(
        F.count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("total_amount").alias("revenue"),
    )

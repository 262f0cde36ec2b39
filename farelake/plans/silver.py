"""Jobs that publish silver and update it incrementally as trips and corrections arrive."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farelake.concurrency import run_concurrently
from farelake.functions import rules
from farelake.operators import corrections
from farelake.operators.cleaning import (
    clean_all_columns,
    deduplicate_trips,
    sort_by_pickup,
    apply_cleaning_rules,
    with_calendar,
)
from farelake.operators.frames import union_by_name
from farelake.operators.joins import join_spread, except_distinct, possible_matches
from farelake.period import Month, in_months, rows_per_month
from farelake.schemas import (
    PICKUP,
    REQUIRED,
    TRIP_KEY,
    TRIP_MONTH,
    TRIP_ORDER,
    TRIP_WEEK,
)
from farelake.session import setting
from farelake.sources.lakehouse import TRIPS_TABLE, Lakehouse
from farelake.sources.scratch import snapshot, temporary_snapshot, temporary_snapshots
from farelake.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20
# A row takes about ten times as much space during a sort as it does on disk.
MAX_SORTED_ROWS = 2_000_000
CORRECTIONS_TABLE = "trip_corrections"
# Above this many stored bytes per incoming row, a month has about as many trips as its batch, or more.
_LOOKUP_THRESHOLD_BYTES = 10
# By default, a union zips co-partitioned DataFrames, which sends all months to the same task.
_DISABLE_UNION_PARTITIONING = ("spark.sql.unionOutputPartitioning", "false")


@dataclass(frozen=True)
class CleaningReport:
    """Row counts from a full silver build."""

    rows_before: int
    rows_per_month: dict[Month, int]

    @property
    def rows_after(self) -> int:
        return sum(self.rows_per_month.values())

    @property
    def rows_removed(self) -> int:
        return self.rows_before - self.rows_after


def filter_valid_trips(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Return typed rows that pass the lakehouse's rules, without deduplicating. Supports streaming."""
    return apply_cleaning_rules(
        bronze.filter(rules.in_own_file_month()) if lake.strict_file_month else bronze,
        lake.period,
    )


def publish(lake: Lakehouse, bronze: DataFrame) -> None:
    """Overwrite silver with the cleaned trips from ``bronze``, applying all stored corrections."""
    lake.silver.replace(
        _sort_for_write(
            lake,
            _deduplicate_and_correct(
                lake, filter_valid_trips(lake, bronze), list(lake.period)
            ),
        )
    )


def publish_counting_copies(lake: Lakehouse, bronze: DataFrame) -> tuple[int, int]:
    """Like :func:`publish`, but return the counts of trips before corrections and of dropped duplicates.

    Duplicates are counted by the tasks that write silver, which avoids an extra shuffle.
    """
    observation = Observation()
    trip_counts = filter_valid_trips(lake, bronze).groupBy(*REQUIRED.names).count()
    trips = trip_counts.observe(observation, F.expr("sum(count - 1) AS copies")).drop(
        "count"
    )
    lake.silver.replace(_sort_for_write(lake, with_calendar(trips)))
    row_count = lake.silver.read().count()
    # Spark drops the observation from a plan that turns out to be empty.
    duplicate_count = observation.get["copies"] if row_count else 0
    if _corrections_table(lake).exists():
        merge_corrections(
            lake,
            _corrections_table(lake).read().filter(in_months(TRIP_MONTH, lake.period)),
        )
    return row_count, duplicate_count


def build(
    lake: Lakehouse, bronze: DataFrame, *, loaded: dict[Month, int] | None = None
) -> CleaningReport:
    """Publish silver and report row counts before and after cleaning.

    Neither count reads a data column. Pass the per-month row counts of the load that produced
    ``bronze`` as ``loaded`` to avoid recounting it.
    """
    count_bronze = bronze.count if loaded is None else partial(sum, loaded.values())
    rows_before, _ = run_concurrently(
        lake.spark, count_bronze, partial(publish, lake, bronze)
    )
    report = CleaningReport(rows_before, rows_per_month(lake.silver.read(), TRIP_MONTH))
    log.info(
        "silver: %d rows before cleaning, %d after, %d removed",
        report.rows_before,
        report.rows_after,
        report.rows_removed,
    )
    for month, row_count in report.rows_per_month.items():
        log.info("silver: %d rows in trip month %s", row_count, month)
    return report


def publish_all_columns(lake: Lakehouse, bronze: DataFrame) -> Table:
    """Overwrite the wide silver table, which keeps every source column."""
    return lake.publish(
        "silver",
        f"{TRIPS_TABLE}_wide",
        clean_all_columns(bronze, lake.period),
        TRIP_MONTH,
    )


def add_trips(lake: Lakehouse, offered: DataFrame) -> list[Month]:
    """Append new trips from a typed, validated batch to silver and return the months it covers.

    Only the batch's pickup dates are read, few existing rows are shuffled, and no existing file is
    rewritten. Trips superseded by a correction are not reinserted.
    """
    if not lake.silver.exists():
        lake.silver.append(
            _sort_for_write(
                lake, _deduplicate_and_correct(lake, offered, list(lake.period))
            )
        )
        return lake.silver.months()
    daily_counts = dict(offered.groupBy(F.col(PICKUP).cast("date")).count().collect())
    monthly_counts: Counter[Month] = Counter()
    for day, row_count in daily_counts.items():
        monthly_counts[Month(day.year, day.month)] += row_count
    if monthly_counts:
        existing = lake.silver.read().filter(
            in_months(TRIP_MONTH, monthly_counts) & rules.pickup_on_days(daily_counts)
        )
        new_trips = except_distinct(
            offered,
            _select_merge_candidates(lake.silver, existing, offered, monthly_counts),
        )
        if "correction_id" in existing.columns:
            corrected_keys = existing.filter("correction_id IS NOT NULL").select(
                *TRIP_KEY
            )
            new_trips = join_spread(
                new_trips, corrected_keys, TRIP_KEY, "left_anti", like=offered
            )
        lake.silver.append(_sort_for_write(lake, with_calendar(new_trips)))
    return sorted(monthly_counts)


def _select_merge_candidates(
    silver: Table,
    stored: DataFrame,
    offered: DataFrame,
    monthly_counts: dict[Month, int],
) -> DataFrame:
    """Select the ``stored`` trips to deduplicate an incoming batch against.

    ``monthly_counts`` holds the batch's rows per month. A stored month that is smaller than its
    share of the batch is included in full. Larger months, such as those receiving only a few
    spillover rows from another file month, are prefiltered with a Bloom filter.
    """
    lookup_counts = {
        month: row_count
        for month, row_count in monthly_counts.items()
        if silver.month_bytes(month) > row_count * _LOOKUP_THRESHOLD_BYTES
    }
    if not lookup_counts:
        return stored
    in_lookup_months = in_months(TRIP_MONTH, lookup_counts)
    candidates = possible_matches(
        stored.filter(in_lookup_months),
        offered.filter(rules.pickup_in_months(lookup_counts)),
        sum(lookup_counts.values()),
    )
    return stored.filter(~in_lookup_months).unionByName(candidates)


def merge_corrections(lake: Lakehouse, valid_corrections: DataFrame) -> list[Month]:
    """Upsert valid corrections into silver and return the months that changed.

    Corrections are first persisted to their own table so that every rebuild can replay them. Each
    corrected row records its correction, so stale or duplicate corrections are no-ops. Pickup time
    is part of the trip key, so a correction cannot move a trip to another month. Only the affected
    months are rewritten, or only the affected weeks if silver is partitioned by week.
    """
    existing = lake.silver.read()
    with temporary_snapshot(
        corrections.get_pending_corrections(valid_corrections, existing)
    ) as updates:
        affected_partitions, merged, _ = run_concurrently(
            lake.spark,
            _sort_for_write(lake, updates)
            .select(*lake.silver.month_columns)
            .distinct()
            .collect,
            partial(corrections.upsert, existing, updates),
            partial(_corrections_table(lake).append, updates),
        )
        lake.silver.replace_months(
            _sort_for_write(lake, merged), map(tuple, affected_partitions)
        )
    return sorted({Month(*partition[:2]) for partition in affected_partitions})


def recompute_months(
    lake: Lakehouse, bronze: DataFrame, months: Collection[Month]
) -> DataFrame:
    """Recompute the silver rows for ``months`` from ``bronze``, applying stored corrections.

    Filters on pickup time because any file month may contain trips from these months.
    """
    return _deduplicate_and_correct(
        lake,
        filter_valid_trips(lake, bronze.filter(rules.pickup_in_months(months))),
        months,
    )


def reprocess(lake: Lakehouse, bronze: DataFrame, months: Collection[Month]) -> None:
    """Rebuild the given trip months from all of ``bronze``, preserving their corrections."""
    if months:
        lake.silver.replace_months(
            _sort_for_write(lake, recompute_months(lake, bronze, months)), months
        )


def _sort_for_write(lake: Lakehouse, trips: DataFrame) -> DataFrame:
    if lake.silver.month_columns == TRIP_WEEK:
        trips = trips.withColumn("trip_week", F.expr(f"int((day({PICKUP}) + 6) div 7)"))
    return sort_by_pickup(trips, lake.silver.month_columns)


def _corrections_table(lake: Lakehouse) -> Table:
    return lake.table("silver", CORRECTIONS_TABLE, TRIP_MONTH)


def _deduplicate_and_correct(
    lake: Lakehouse, rows: DataFrame, months: Collection[Month]
) -> DataFrame:
    """Deduplicate typed ``rows`` and apply the stored corrections for ``months``."""
    corrections_table = _corrections_table(lake)
    if not corrections_table.exists():
        return deduplicate_trips(rows)
    latest_corrections = snapshot(
        corrections.get_latest_corrections(
            corrections_table.read().filter(in_months(TRIP_MONTH, months))
        )
    )
    return corrections.upsert(deduplicate_trips(rows), latest_corrections, like=rows)


def compact(lake: Lakehouse, target_bytes: int = TARGET_FILE_BYTES) -> list[Month]:
    """Compact partitions where appends have left too many small files, and return their months.

    Each output file covers a contiguous range of pickup times, so a scan for one day can skip the
    other files. Silver rows are distinct, so the ranges stay balanced even when many trips share
    a pickup time.
    """
    compaction_plan = {}
    for (
        *partition,
        row_count,
        file_count,
        size_bytes,
    ) in lake.silver.file_sizes().collect():
        if file_count >= 2 * math.ceil(size_bytes / target_bytes):
            compaction_plan[tuple(partition)] = row_count, math.ceil(
                size_bytes / target_bytes
            )
    if compaction_plan:
        existing = lake.silver.read()
        partition_columns = lake.silver.month_columns
        with temporary_snapshots() as store, setting(
            lake.spark, *_DISABLE_UNION_PARTITIONING
        ):
            jobs = (
                partial(
                    _partition_for_files,
                    existing.filter(in_months(partition_columns, [partition])),
                    row_count,
                    file_count,
                    store,
                )
                for partition, (row_count, file_count) in compaction_plan.items()
            )
            lake.silver.replace_months(
                union_by_name(run_concurrently(lake.spark, *jobs)), compaction_plan
            )
    return sorted({Month(*partition[:2]) for partition in compaction_plan})


def _partition_for_files(
    trips: DataFrame, rows: int, files: int, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Sort a month's ``rows`` trips into ``files`` range partitions, one per output file.

    A file with too many rows for one task to sort is split into consecutive runs that are sorted in
    parallel. The runs are materialized, so the task that writes the file only concatenates them.
    """
    runs_per_file = math.ceil(rows / files / MAX_SORTED_ROWS)
    sorted_trips = trips.repartitionByRange(
        files * runs_per_file, *TRIP_ORDER
    ).sortWithinPartitions(*TRIP_ORDER)
    if runs_per_file == 1:
        return sorted_trips
    materialized = store(sorted_trips)
    file_names = sorted(path.rpartition("/")[2] for path in materialized.inputFiles())
    runs = [
        materialized.filter(F.col("_metadata.file_name") == name) for name in file_names
    ]
    return union_by_name(
        union_by_name(runs[start : start + runs_per_file]).coalesce(1)
        for start in range(0, len(runs), runs_per_file)
    )


def count_rows_by_month(silver: DataFrame) -> DataFrame:
    """Count silver rows per trip month."""
    return (
        silver.groupBy(*TRIP_MONTH).agg(F.count("*").alias("qtd")).orderBy(*TRIP_MONTH)
    )

"""Build an audit trail by joining streamed corrections to the streamed trip records they amend."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.concurrency import run_concurrently
from farelake.functions import rules
from farelake.operators.cleaning import sort_by_pickup
from farelake.operators.corrections import VERSION_COLUMNS
from farelake.operators.frames import union_by_name
from farelake.operators.joins import (
    fits_broadcast,
    join_spread,
    except_distinct,
    possible_matches,
)
from farelake.period import Month, Period, in_months
from farelake.schemas import DROPOFF, PICKUP, TRIP_KEY, TRIP_MONTH
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.scratch import temporary_snapshots
from farelake.sources.tables import StreamBatch, Table
from farelake.streaming.runner import start

PAIRS_TABLE = "correction_audit"

_RECORD_COLUMNS = (*TRIP_KEY, "total_amount")
_WITHIN_CORRECTION_WINDOW = (
    f"issued_at BETWEEN {PICKUP} AND {PICKUP} + INTERVAL 90 DAYS"
)


class _PickupDayFilter:
    """A pruning predicate for the pickup dates in a DataFrame, along with its row count.

    The underlying per-day counts are computed lazily in a single scan and cached.
    """

    def __init__(self, period: Period, df: DataFrame) -> None:
        self._period = period
        self._part = df

    @cached_property
    def _counts(self) -> list[Row]:
        pickup_date = F.when(F.col("trip_month") > 0, F.col(PICKUP).cast("date")).alias(
            "day"
        )
        return self._part.groupBy(*TRIP_MONTH, pickup_date).count().collect()

    @property
    def days(self) -> Column:
        day_predicate = rules.pickup_on_days(
            [row.day for row in self._counts if row.day]
        )
        if any(row.day is None for row in self._counts):
            day_predicate |= ~self._period.contains(PICKUP)
        return (
            in_months(TRIP_MONTH, {Month(*row[:2]) for row in self._counts})
            & day_predicate
        )

    @property
    def rows(self) -> int:
        return sum(row["count"] for row in self._counts)

    def matches(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return possible_matches(existing_df.filter(self.days), incoming_df, self.rows)


def pair_corrections(
    lake: Lakehouse,
    bronze: DataFrame,
    corrections: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append an audit row for each trip record and each correction issued within 90 days of its pickup.

    Either side can arrive arbitrarily late, so a stream-stream join would keep every trip in its
    state store indefinitely. Instead, each side is deduplicated into a table, with rows tagged by
    the batch they first arrived in. A match is written when its second side arrives. The lookup
    is pruned to that batch's pickup dates, and a Bloom filter is applied before the shuffle.
    """
    records_table = lake.table("silver", "audit_records", TRIP_MONTH)
    corrections_table = lake.table("silver", "audit_corrections", TRIP_MONTH)
    audit_table = lake.table("silver", PAIRS_TABLE)

    def process_batch(rows: DataFrame, batch: StreamBatch) -> None:
        append_new = partial(_append_new_rows, lake.period)
        is_first_batch = not corrections_table.exists()
        with temporary_snapshots() as materialize:
            incoming_corrections = rows.filter("correction_id IS NOT NULL")
            if not is_first_batch:
                # Deduplicating against stored corrections takes several scans, and each scan of a
                # batch reads the files of both streams regardless of filters.
                incoming_corrections = materialize(incoming_corrections)
            record_filter, correction_filter = run_concurrently(
                lake.spark,
                partial(
                    append_new,
                    records_table,
                    rows.filter("correction_id IS NULL").drop(*VERSION_COLUMNS),
                    batch,
                ),
                partial(append_new, corrections_table, incoming_corrections, batch),
            )
            all_records = records_table.read()
            all_corrections = corrections_table.read()
            is_new = F.col("batch") == _format_batch_id(batch)

            new_corrections = all_corrections.filter(is_new & correction_filter.days)
            candidate_records = correction_filter.matches(
                all_records, new_corrections.select(*TRIP_KEY)
            )
            if not fits_broadcast(correction_filter.rows):
                # A shuffle join scans the candidates twice, first to detect skewed keys.
                candidate_records = materialize(candidate_records)
            pairs = _join_corrections(candidate_records, new_corrections)

            if not is_first_batch:
                new_records = all_records.filter(is_new & record_filter.days)
                pending = materialize(
                    record_filter.matches(
                        all_corrections.filter(~is_new), new_records.select(*TRIP_KEY)
                    )
                )
                pairs = pairs.union(_join_corrections(new_records, pending))
            audit_table.append(pairs, batch)

    combined_stream = union_by_name(
        [
            bronze.select(*_RECORD_COLUMNS).dropna(subset=[PICKUP, DROPOFF]),
            corrections.filter(_WITHIN_CORRECTION_WINDOW).select(
                *_RECORD_COLUMNS, *VERSION_COLUMNS
            ),
        ]
    )
    return start(
        lake,
        "audit",
        _with_month(combined_stream, lake.period),
        process_batch,
        every=every,
    )


def _with_month(rows: DataFrame, period: Period) -> DataFrame:
    """Add the pickup partition columns. Out-of-period pickups span decades, so they share month 0."""
    month = F.when(period.contains(PICKUP), F.month(PICKUP)).otherwise(0)
    return rows.withColumns({"trip_year": F.lit(period.year), "trip_month": month})


def _format_batch_id(batch: StreamBatch) -> str:
    return f"{batch.query_id}/{batch.number}"


def _append_new_rows(
    period: Period, table: Table, rows: DataFrame, batch: StreamBatch
) -> _PickupDayFilter:
    """Append the distinct ``rows`` not yet in the table, and return a date filter covering all ``rows``.

    A new table contains only these rows, so the filter is built from it to avoid rescanning the batch.
    """
    day_filter = _PickupDayFilter(period, rows)
    table_existed = table.exists()
    new_rows = (
        except_distinct(rows, day_filter.matches(table.read(), rows))
        if table_existed
        else rows.distinct()
    )
    table.append(
        sort_by_pickup(new_rows.withColumn("batch", F.lit(_format_batch_id(batch)))),
        batch,
    )
    return day_filter if table_existed else _PickupDayFilter(period, table.read())


def _join_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    old_amounts = records.selectExpr(*TRIP_KEY, "total_amount AS old_amount")
    new_amounts = corrections.selectExpr(
        *TRIP_KEY, *VERSION_COLUMNS, "total_amount AS new_amount"
    )
    pairs = join_spread(old_amounts, new_amounts, TRIP_KEY, "inner")
    return pairs.select(
        "correction_id", *TRIP_KEY, "issued_at", "old_amount", "new_amount"
    )

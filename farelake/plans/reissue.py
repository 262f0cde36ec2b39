"""Propagate a reissued file month through the layers, rewriting only the affected months."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.cleaning import apply_cleaning_rules, with_calendar
from farelake.operators.conform import to_bronze, conform, conformed_columns
from farelake.operators.frames import union_by_name
from farelake.operators.joins import join_null_safe, possible_matches
from farelake.period import Month, Period, in_months, distinct_months
from farelake.plans import bronze as bronze_jobs
from farelake.plans import gold, silver
from farelake.schemas import DELIVERY_MONTH, FILE_MONTH, PICKUP, REQUIRED, TRIP_MONTH
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.scratch import snapshot
from farelake.sources.storage import Ledger


class Reissue:
    """A new version of entire file months, compared with the bronze rows it will replace.

    Pass the delivery's ``file_months``, if known, to avoid scanning for them.
    """

    def __init__(
        self,
        bronze: DataFrame,
        delivery: DataFrame,
        period: Period,
        file_months: list[Month] | None = None,
    ) -> None:
        is_reissued = in_months(
            FILE_MONTH, file_months or distinct_months(delivery, DELIVERY_MONTH)
        )
        self._period = period
        self._kept = bronze.filter(~is_reissued)
        self._old = bronze.filter(is_reissued)
        self._new = to_bronze([delivery])

    @property
    def bronze_after(self) -> DataFrame:
        """Bronze with the reissue applied, limited to the required and file month columns."""
        return union_by_name(
            df.select(*REQUIRED.names, *FILE_MONTH) for df in (self._kept, self._new)
        )

    @cached_property
    def trip_months(self) -> list[Month]:
        """The silver months that have a valid trip in either the replaced rows or the new rows."""
        valid_df = union_by_name(
            apply_cleaning_rules(df, self._period) for df in (self._old, self._new)
        )
        return distinct_months(with_calendar(valid_df), TRIP_MONTH)

    def silver_changes(self) -> DataFrame:
        """Return the trips to ``insert`` into and ``delete`` from silver.

        Only the old and new versions are compared in full. Differing trips that also appear in
        unchanged file months are excluded, since they are in silver both before and after.
        """
        versions_df = union_by_name(
            apply_cleaning_rules(df, self._period, F.lit(is_new).alias("is_new"))
            for df, is_new in ((self._old, False), (self._new, True))
        )
        diff_df = snapshot(
            versions_df.groupBy(*REQUIRED.names)
            .agg(
                F.bool_or("is_new").alias("in_new"),
                F.expr("bool_or(NOT is_new)").alias("in_old"),
            )
            .filter("in_new != in_old")
        )
        keys_df = diff_df.select(REQUIRED.names)
        candidates_df = possible_matches(
            apply_cleaning_rules(self._kept, self._period), keys_df, keys_df.count()
        )
        return join_null_safe(
            diff_df, candidates_df.distinct(), REQUIRED.names, "left_anti"
        ).selectExpr(
            "if(in_new, 'insert', 'delete') AS change",
            *REQUIRED.names,
            f"month({PICKUP}) AS trip_month",
        )


def reprocess_silver(
    lake: Lakehouse,
    bronze: DataFrame,
    delivery: DataFrame,
    file_months: list[Month] | None = None,
) -> list[Month]:
    """Rewrite the silver months affected by a reissue of ``bronze`` and return those months."""
    reissue = Reissue(bronze, delivery, lake.period, file_months)
    silver.reprocess(lake, reissue.bronze_after, reissue.trip_months)
    return reissue.trip_months


def apply(lake: Lakehouse, delivery: DataFrame) -> list[Month]:
    """Apply a reissue to all layers and return the affected trip months.

    The previous version is superseded in the landing zone first, so later runs cannot reload it.
    A delivery that lacks required columns fails before anything is replaced.
    """
    conformed_columns(delivery.schema, REQUIRED)
    file_months = distinct_months(delivery, DELIVERY_MONTH)
    pending = (_in_progress_ledger(lake).latest() or {}).get("file_months", [])
    _in_progress_ledger(lake).record(
        {"file_months": sorted({*map(tuple, pending), *file_months})}
    )
    lake.landing.supersede(delivery, file_months)
    return finish(lake, landed=file_months)


def finish(lake: Lakehouse, *, landed: Collection[Month] = ()) -> list[Month]:
    """Propagate an in-progress or interrupted reissue from the landing zone through the layers.

    Bronze is overwritten last because only its old rows identify the trip months that lose trips.
    A retry after an earlier failure therefore finds the same months.

    An interrupted reissue may have recorded file months that it never landed, so the months are
    read from the files unless all recorded months have just been ``landed``.
    """
    entry = _in_progress_ledger(lake).latest()
    affected_months = []
    if entry is None:
        return affected_months
    pending = [Month(*month) for month in entry["file_months"]]
    if deliveries := lake.landing.read(pending):
        reissue_df = conform(deliveries)
        file_months = (
            pending
            if set(pending) == set(landed)
            else distinct_months(reissue_df, DELIVERY_MONTH)
        )
        affected_months = reprocess_silver(
            lake, lake.bronze.read(), reissue_df, file_months
        )
        gold.refresh(lake, affected_months)
        bronze_jobs.overwrite_months(lake, reissue_df, file_months=file_months)
    _in_progress_ledger(lake).record(None)
    return affected_months


def _in_progress_ledger(lake: Lakehouse) -> Ledger:
    return Ledger(lake.root / "_reissues")

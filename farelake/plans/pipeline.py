"""Pipeline orchestration: full runs from landing to gold, incremental monthly runs and corrections."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.cleaning import with_calendar
from farelake.operators.corrections import filter_valid_corrections
from farelake.operators.frames import literal_frame, union_by_name
from farelake.period import Month, Period, in_months, distinct_months
from farelake.plans import bronze, gold, reissue, silver, totals
from farelake.schemas import FILE_MONTH, TRIP_MONTH
from farelake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

# Layers in build order; each reads the published output of the upstream layer.
# Each builder also receives the upstream layer's report, or None if this run did not build it.
LAYERS: dict[str, Callable[[Lakehouse, Any], object]] = {
    "bronze": lambda lake, _: bronze.load(lake),
    "silver": lambda lake, bronze_counts: silver.build(
        lake, lake.bronze.read(), loaded=bronze_counts
    ),
    "gold": lambda lake, _: gold.build(lake),
}

RUN_REPORT_SCHEMA = (
    "_year INT, _month INT, trip_month INT, added BIGINT, qtd_corridas BIGINT, "
    "avg_total_amount DOUBLE"
)


def run(
    spark: SparkSession,
    base_path: str,
    year: int,
    months: Sequence[int],
    *,
    suffix: str = "",
    managed_silver: bool = False,
    strict_file_month: bool | None = None,
) -> Lakehouse:
    """Build bronze, silver and gold from the landing files under ``base_path``, logging row counts.

    Options are passed to :class:`~farelake.sources.lakehouse.Lakehouse`. Previously received
    reissues and corrections are preserved.
    """
    options = {
        "suffix": suffix,
        "managed_silver": managed_silver,
        "strict_file_month": strict_file_month,
    }
    lake = Lakehouse(spark, base_path, Period(year, months), **options)
    run_layers(lake)
    return lake


def run_layers(lake: Lakehouse, through: str = "gold") -> list[str]:
    """Build the layers up to and including ``through`` and return the names of those built.

    Each completed layer is recorded in a ledger. If the last run had the same period and rules but
    did not finish gold, this run resumes it and skips the recorded layers. Unrecorded output is
    rebuilt even if it looks complete. After a completed run, the next one starts from landing.
    """
    all_layers = list(LAYERS)
    target_layers = all_layers[: all_layers.index(through) + 1]
    ledger = lake.runs
    months = [str(month) for month in lake.period]
    run_state = {
        "months": months,
        "strict_file_month": lake.strict_file_month,
        "finished": [],
    }
    last_state = ledger.latest()
    if (
        last_state
        and last_state | {"finished": []} == run_state
        and last_state["finished"] != all_layers
    ):
        run_state = last_state
        log.info(
            "continuing a run that finished %s",
            ", ".join(run_state["finished"]) or "no layer",
        )
    else:
        ledger.record(run_state)

    layers_to_build = [
        layer for layer in target_layers if layer not in run_state["finished"]
    ]
    report = None
    for layer in layers_to_build:
        report = LAYERS[layer](lake, report)
        run_state["finished"].append(layer)
        ledger.record(run_state)
    return layers_to_build


def layer_counts(lake: Lakehouse) -> DataFrame:
    """Count the rows in each layer, from the period's landing files to the two gold tables."""
    layer_dfs = {
        "landing": lake.landing.rows(lake.period),
        "bronze": lake.bronze.read(),
        "silver": lake.silver.read(),
        "gold_month": lake.monthly_amount.read(),
        "gold_hour": lake.hourly_passengers.read(),
    }
    return union_by_name(
        df.agg(F.lit(layer).alias("layer"), F.count("*").alias("qtd"))
        for layer, df in layer_dfs.items()
    )


def run_month(lake: Lakehouse, file_month: Month) -> DataFrame:
    """Load a month's new landing files into bronze, then call :func:`run_file_month`.

    Any interrupted reissue is completed first; otherwise its files would be appended as new data.
    """
    reissue.finish(lake)
    bronze.load_new_files(
        lake, lake.landing.read([file_month]), file_months=[file_month]
    )
    return run_file_month(lake, lake.bronze.read(), file_month)


def run_file_month(
    lake: Lakehouse, bronze_df: DataFrame, file_month: Month
) -> DataFrame:
    """Idempotently load one bronze file month into silver and gold.

    Trips outside the file month go to their own pickup months, and trips already loaded from other
    files are skipped. Returns a post-load summary of every silver month. Both the summary and gold
    are computed from stored per-file totals, so only the new files are scanned for them.
    """
    previous_files = totals.snapshot_silver_files(lake)
    silver.add_trips(
        lake,
        silver.filter_valid_trips(
            lake, bronze_df.filter(in_months(FILE_MONTH, [file_month]))
        ),
    )

    hourly_df = totals.get_hourly_totals(lake, previous_files)
    gold.publish_from_totals(lake, hourly_df)
    monthly_df = hourly_df.groupBy(*TRIP_MONTH).agg(
        F.sum("added"), F.sum("trips"), F.sum("revenue") / F.sum("trips")
    )
    report_rows = (
        (*file_month, month, *metrics)
        for _, month, *metrics in sorted(monthly_df.collect())
    )
    return literal_frame(lake.spark, report_rows, RUN_REPORT_SCHEMA)


def apply_corrections(lake: Lakehouse, corrections_df: DataFrame) -> None:
    """Merge valid corrections into silver and refresh gold for the months they reference.

    Gold is refreshed for all referenced months, not just those that changed, so a rerun recovers
    from a failure between the silver and gold writes.
    """
    valid_df = filter_valid_corrections(corrections_df, lake.period)
    silver.merge_corrections(lake, valid_df)
    gold.refresh(lake, distinct_months(with_calendar(valid_df), TRIP_MONTH))

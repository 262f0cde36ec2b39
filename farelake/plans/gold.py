"""Jobs that publish the two core gold tables, in full or incrementally for changed months."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.concurrency import run_concurrently
from farelake.marts import questions
from farelake.period import Month, in_months
from farelake.schemas import TRIP_MONTH
from farelake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def publish_monthly_amount(lake: Lakehouse, silver: DataFrame) -> None:
    """Overwrite the gold table of average trip amount by month."""
    lake.monthly_amount.replace(questions.monthly_amount(silver))


def publish_hourly_passengers(
    lake: Lakehouse, silver: DataFrame, *, stored: bool = True
) -> None:
    """Overwrite the gold table of average passenger count by hour of day in May."""
    may = questions.get_may_month(lake.period)
    lake.hourly_passengers.replace(
        questions.hourly_passengers(silver, may, stored=stored)
    )


def publish(lake: Lakehouse) -> None:
    """Rebuild both gold tables from the silver table."""
    silver_df = lake.silver.read()
    run_concurrently(
        lake.spark,
        partial(publish_monthly_amount, lake, silver_df),
        partial(publish_hourly_passengers, lake, silver_df),
    )


def build(lake: Lakehouse) -> None:
    """Publish both gold tables and log their row counts."""
    publish(lake)
    tables = (lake.monthly_amount, lake.hourly_passengers)
    row_counts = run_concurrently(lake.spark, *(table.read().count for table in tables))
    for table, row_count in zip(tables, row_counts, strict=True):
        log.info("gold: %d rows in %s", row_count, table.name)


def refresh_monthly_amount(
    lake: Lakehouse, silver: DataFrame, months: Collection[Month]
) -> None:
    """Recompute ``months``, reading only their silver partitions. Months with no trips are removed."""
    if not lake.monthly_amount.exists():
        publish_monthly_amount(lake, silver)
    elif months:
        is_changed = in_months(TRIP_MONTH, months)
        unchanged_df = lake.monthly_amount.read().filter(~is_changed)
        recomputed_df = questions.monthly_amount(silver.filter(is_changed))
        lake.monthly_amount.replace(unchanged_df.unionByName(recomputed_df))


def refresh_hourly_passengers(
    lake: Lakehouse, silver: DataFrame, months: Collection[Month]
) -> None:
    """Recompute the hourly table if ``months`` includes May or the table does not exist."""
    if (
        questions.get_may_month(lake.period) in months
        or not lake.hourly_passengers.exists()
    ):
        publish_hourly_passengers(lake, silver)


def refresh(lake: Lakehouse, months: Collection[Month]) -> None:
    """Refresh both gold tables after the silver table has changed in ``months``."""
    silver_df = lake.silver.read()
    run_concurrently(
        lake.spark,
        partial(refresh_monthly_amount, lake, silver_df, months),
        partial(refresh_hourly_passengers, lake, silver_df, months),
    )


def publish_from_totals(lake: Lakehouse, hours: DataFrame) -> None:
    """Rebuild both gold tables from :func:`farelake.plans.totals.get_hourly_totals`, without reading trips."""

    def build_aggs(total_col: str, alias: str) -> list[Column]:
        return [
            F.expr(f"round(sum({total_col}) / sum(trips), 2) AS {alias}"),
            F.sum("trips").alias("qtd_corridas"),
        ]

    monthly_df = hours.groupBy(*TRIP_MONTH).agg(
        *build_aggs("revenue", "media_total_amount")
    )
    may_df = hours.filter(in_months(TRIP_MONTH, [questions.get_may_month(lake.period)]))
    may_df = may_df.groupBy("trip_hour").agg(
        *build_aggs("passengers", "media_passenger_count")
    )
    run_concurrently(
        lake.spark,
        partial(lake.monthly_amount.replace, monthly_df),
        partial(lake.hourly_passengers.replace, may_df),
    )

"""Write source deliveries to the landing zone."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from farelake.concurrency import run_concurrently
from farelake.operators.frames import union_by_name
from farelake.period import Month, in_months
from farelake.schemas import DELIVERY_MONTH
from farelake.session import setting
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.landing import PARQUET_TIMESTAMP_CONF

log = logging.getLogger(__name__)


def fill(lake: Lakehouse, deliveries: Sequence[DataFrame]) -> dict[Month, str]:
    """Write the period's incomplete months to the landing zone and return each month's status.

    A month is ``skipped`` if it is already complete, ``missing`` if no delivery has rows for it,
    and ``written`` otherwise. It is marked complete only after its last delivery is written, and
    its first delivery overwrites any partial output from an interrupted run.
    """
    landing = lake.landing
    pending = [month for month in lake.period if not landing.is_complete(month)]
    written: set[Month] = set()
    overwrite_jobs, append_jobs = [], []
    for delivery, months in zip(
        deliveries, _months_per_delivery(deliveries, pending), strict=True
    ):
        overwrite_jobs.append(
            partial(landing.write, delivery, months - written, overwrite=True)
        )
        append_jobs.append(
            partial(landing.write, delivery, months & written, overwrite=False)
        )
        written |= months
    with setting(lake.spark, *PARQUET_TIMESTAMP_CONF):
        # Each overwrite has its own months and staging directory. Appends share one, so they run serially.
        run_concurrently(lake.spark, *overwrite_jobs)
        for append_job in append_jobs:
            append_job()
    for month in written:
        landing.mark_complete(month)

    statuses = {
        month: (
            "written"
            if month in written
            else "missing" if month in pending else "skipped"
        )
        for month in lake.period
    }
    log.info(
        "landing: %s",
        ", ".join(f"{month} {status}" for month, status in statuses.items()),
    )
    return statuses


def _months_per_delivery(
    deliveries: Sequence[DataFrame], target_months: Sequence[Month]
) -> list[set[Month]]:
    """Return the subset of ``target_months`` present in each delivery."""
    delivery_months: list[set[Month]] = [set() for _ in deliveries]
    if deliveries and target_months:
        df = union_by_name(
            delivery.selectExpr(f"{index} AS delivery", *DELIVERY_MONTH)
            for index, delivery in enumerate(deliveries)
        )
        for index, year, month in (
            df.filter(in_months(DELIVERY_MONTH, target_months)).distinct().collect()
        ):
            delivery_months[index].add(Month(year, month))
    return delivery_months

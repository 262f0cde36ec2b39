"""Streaming loads for the bronze, silver and gold layers. Each micro-batch reuses the batch job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.concurrency import run_concurrently
from farelake.functions import rules
from farelake.operators.conform import to_bronze, load_time
from farelake.operators.corrections import filter_valid_corrections
from farelake.plans import gold, silver, totals
from farelake.schemas import EXTENDED_SOURCE, FILE_MONTH, LOADED_AT
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.tables import StreamBatch, Table
from farelake.streaming.runner import start


def landing_to_bronze(
    lake: Lakehouse, landing_streams: Sequence[DataFrame], *, every: str | None = None
) -> StreamingQuery:
    """Append the landing streams, one per source schema, to bronze exactly once."""

    def append_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        lake.bronze.append(batch_df.withColumn(LOADED_AT, load_time()), batch)

    return start(
        lake,
        "bronze",
        to_bronze(landing_streams, EXTENDED_SOURCE),
        append_batch,
        every=every,
    )


def bronze_to_silver(
    lake: Lakehouse, bronze: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Add each batch's new trips to silver. Replaying a batch is a no-op."""

    def process_batch(batch_df: DataFrame, _: StreamBatch) -> None:
        silver.add_trips(lake, batch_df)

    return start(
        lake,
        "silver",
        silver.filter_valid_trips(lake, bronze),
        process_batch,
        every=every,
    )


def bronze_to_gold(
    lake: Lakehouse, bronze: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Load silver as in :func:`bronze_to_silver`, then refresh gold from the totals of the new files."""

    def process_batch(batch_df: DataFrame, _: StreamBatch) -> None:
        silver.add_trips(lake, batch_df)
        gold.publish_from_totals(lake, totals.get_hourly_totals(lake))

    return start(
        lake,
        "gold",
        silver.filter_valid_trips(lake, bronze),
        process_batch,
        every=every,
    )


def corrections_to_silver(
    lake: Lakehouse, corrections: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Merge each batch of corrections into the silver table. Corrections may arrive out of order."""

    def merge_batch(batch_df: DataFrame, _: StreamBatch) -> None:
        silver.merge_corrections(lake, batch_df)

    return start(
        lake,
        "corrections",
        filter_valid_corrections(corrections, lake.period),
        merge_batch,
        every=every,
    )


def get_routing_tables(lake: Lakehouse) -> tuple[Table, Table]:
    """Return the tables for accepted and quarantined rows."""
    return (
        lake.table("bronze", "accepted", FILE_MONTH),
        lake.table("bronze", "quarantined", FILE_MONTH),
    )


def route_by_quality(
    lake: Lakehouse, bronze: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Append valid rows to the accepted table and quarantine the rest with a rejection reason.

    Each table tracks its committed batches, so a restart only retries the incomplete append.
    """
    accepted_table, quarantine_table = get_routing_tables(lake)

    def route_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        run_concurrently(
            lake.spark,
            partial(
                accepted_table.append,
                batch_df.filter("reason IS NULL").drop("reason"),
                batch,
            ),
            partial(
                quarantine_table.append, batch_df.filter("reason IS NOT NULL"), batch
            ),
        )

    validated_df = bronze.withColumn("reason", rules.first_failed_rule(lake.period))
    return start(lake, "routing", validated_df, route_batch, every=every)


def summarize_routing_outcomes(lake: Lakehouse) -> DataFrame:
    """Count rows by load date and outcome, with each outcome's share of the daily total."""
    accepted_df, quarantined_df = (table.read() for table in get_routing_tables(lake))
    load_date = F.to_date(LOADED_AT).alias("load_date")
    return (
        accepted_df.select(load_date, F.lit("accepted").alias("outcome"))
        .union(quarantined_df.select(load_date, "reason"))
        .groupBy("load_date", "outcome")
        .agg(F.count("*").alias("qtd"))
        .selectExpr("*", "qtd / sum(qtd) OVER (PARTITION BY load_date) AS share")
    )

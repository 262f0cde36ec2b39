"""Silver builds with data quality gates that quarantine invalid rows or entire files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.concurrency import run_concurrently
from farelake.operators.joins import fits_broadcast, semi_join_groups
from farelake.plans import silver
from farelake.quality import files, violations
from farelake.schemas import FILE_MONTH
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.tables import Table


class RowsUnaccountedError(RuntimeError):
    """Raised when the output row counts do not reconcile with the input row count."""


def publish_with_quarantine(lake: Lakehouse, bronze_df: DataFrame) -> Table:
    """Publish silver, quarantine the rejected rows and return the quarantine table.

    Every bronze row must end up in silver, dropped as a duplicate, or in quarantine. All four
    counts are computed independently, so the reconciliation cannot pass by construction.
    """
    rejected_df = violations.get_rejected_rows(bronze_df, lake.period)
    quarantine_table, (silver_count, duplicate_count), bronze_count = run_concurrently(
        lake.spark,
        partial(lake.publish, "silver", "quarantine", rejected_df, FILE_MONTH),
        partial(silver.publish_counting_copies, lake, bronze_df),
        bronze_df.count,
    )
    quarantine_count = quarantine_table.read().count()
    if bronze_count != silver_count + duplicate_count + quarantine_count:
        raise RowsUnaccountedError(
            f"bronze has {bronze_count} rows, but {silver_count} are in silver, "
            f"{duplicate_count} are copies and {quarantine_count} are in quarantine"
        )
    return quarantine_table


def publish_from_valid_files(lake: Lakehouse, bronze_df: DataFrame) -> Table:
    """Write per-file quality results, publish silver from the passing files and return the results."""
    results = lake.publish(
        "bronze", "file_verdicts", files.check_file_quality(bronze_df, lake.period)
    )
    failed_files_df = results.read().filter("held").select("_source_file")
    if fits_broadcast(failed_files_df.count()):
        valid_df = bronze_df.join(
            F.broadcast(failed_files_df), "_source_file", "left_anti"
        )
    else:
        valid_df = semi_join_groups(
            bronze_df, results.read().filter("NOT held"), ["_source_file"], "file_rows"
        )
    silver.publish(lake, valid_df)
    return results

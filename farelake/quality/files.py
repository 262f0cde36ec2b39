"""Landing file checks: download completeness, duplicate loads and readiness for silver.

The fetch log and bronze are each aggregated to one row per file or month before they are compared.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import rules
from farelake.period import Period, in_months
from farelake.schemas import DELIVERY_MONTH, FILE_MONTH, LOADED_AT

# Sort key for a file's fetch attempts; the maximum is the latest attempt.
_ATTEMPT_ORDER = ("started_at", "attempt_id")

_IS_COMPLETE = """
    http_status <=> 200 AND finished_at IS NOT NULL
    AND (expected_bytes IS NULL OR expected_bytes = written_bytes)
"""


def find_pending_months(
    bronze: DataFrame, attempts: DataFrame, period: Period
) -> DataFrame:
    """Return the months in the period or the fetch log that have no file loaded into bronze yet."""
    period_months = bronze.sparkSession.range(1).select(
        F.lit(period.year).alias("file_year"),
        F.explode(F.lit(list(period.months))).alias("file_month"),
    )
    expected_months = (
        attempts.select(*DELIVERY_MONTH, "file_path")
        .unionByName(period_months, allowMissingColumns=True)
        .groupBy(*DELIVERY_MONTH)
        .agg(
            in_months(DELIVERY_MONTH, period).alias("in_period"),
            F.count_distinct("file_path").alias("known_files"),
        )
    )
    loaded_months = bronze.select(*FILE_MONTH).distinct().toDF(*DELIVERY_MONTH)
    return expected_months.join(loaded_months, list(DELIVERY_MONTH), "left_anti")


def find_landed_files(attempts: DataFrame) -> DataFrame:
    """Return the paths of files whose latest fetch completed."""
    return (
        _summarize_fetches_by_file(attempts)
        .filter("latest.complete")
        .select("file_path")
    )


def find_incomplete_fetches(attempts: DataFrame) -> DataFrame:
    """Return the files whose latest fetch did not complete, marked as absent or partial."""
    incomplete = _summarize_fetches_by_file(attempts).filter("NOT latest.complete")
    return incomplete.selectExpr(
        "file_path",
        "latest.file_year",
        "latest.file_month",
        "if(latest.written_bytes > 0, 'partial', 'absent') AS state",
        "latest.attempt_id",
        "attempts",
        "was_complete",
        "latest.error_text",
    )


def summarize_fetch_reliability(attempts: DataFrame) -> DataFrame:
    """Summarize fetch attempts, landed files, and their bytes and declared rows per file month."""
    return (
        _summarize_fetches_by_file(attempts)
        .select("attempts", "complete_at_once", "latest.*")
        .groupBy(*DELIVERY_MONTH)
        .agg(
            F.count("*").alias("files"),
            F.sum("attempts").alias("attempts"),
            F.count_if("complete_at_once").alias("first_try_files"),
            F.count_if("complete").alias("landed_files"),
            F.expr("sum(if(complete, written_bytes, 0)) AS landed_bytes"),
            F.expr("sum(if(complete, coalesce(declared_rows, 0), 0)) AS declared_rows"),
        )
    )


def _summarize_fetches_by_file(attempts: DataFrame) -> DataFrame:
    detail_columns = (
        "complete",
        *DELIVERY_MONTH,
        "written_bytes",
        "declared_rows",
        "error_text",
    )
    return (
        attempts.withColumn("complete", F.expr(_IS_COMPLETE))
        .groupBy("file_path")
        .agg(
            F.max(F.struct(*_ATTEMPT_ORDER, *detail_columns)).alias("latest"),
            F.min(F.struct(*_ATTEMPT_ORDER, "complete"))["complete"].alias(
                "complete_at_once"
            ),
            F.count("*").alias("attempts"),
            F.bool_or("complete").alias("was_complete"),
        )
    )


def reconcile_row_counts(bronze: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compare each file's declared row count with the number of rows loaded into bronze."""
    declared_count = F.when(
        F.isnotnull("declared_rows"), F.struct(*_ATTEMPT_ORDER, "declared_rows")
    )
    fetch_stats = attempts.groupBy("file_path").agg(
        F.count("*").alias("attempts"),
        F.max(declared_count)["declared_rows"].alias("declared_rows"),
    )
    load_stats = bronze.groupBy(F.col("_source_file").alias("file_path")).agg(
        F.count("*").alias("loaded_rows"), F.count_distinct(LOADED_AT).alias("loads")
    )
    status_sql = """
        CASE WHEN attempts = 0 THEN 'not_logged'
             WHEN loaded_rows = 0 THEN 'not_loaded'
             WHEN loads > 1 THEN 'reloaded'
             WHEN declared_rows IS NULL THEN 'undeclared'
             WHEN loaded_rows < declared_rows THEN 'short'
             WHEN loaded_rows > declared_rows THEN 'over'
             ELSE 'ok' END
    """
    file_stats = fetch_stats.join(load_stats, "file_path", "full").fillna(
        0, ["attempts", "loaded_rows", "loads"]
    )
    return file_stats.withColumn("status", F.expr(status_sql))


def check_file_quality(
    bronze: DataFrame, period: Period, max_invalid_ratio: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Compute each file's ratio of invalid rows and flag files that exceed ``max_invalid_ratio``.

    A pickup outside the period does not count against the file.
    """
    is_invalid = rules.is_false_or_null(rules.passes_rules(period, without=["period"]))
    counts = bronze.groupBy("_source_file").agg(
        F.count("*").alias("file_rows"), F.count_if(is_invalid).alias("bad_rows")
    )
    return counts.selectExpr(
        "*",
        "bad_rows / file_rows AS bad_share",
        f"bad_rows * {max_invalid_ratio.denominator} > file_rows * {max_invalid_ratio.numerator} AS held",
    )

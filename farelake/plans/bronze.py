"""Bronze ingestion jobs: full loads, incremental file loads and monthly partition overwrites."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.conform import to_bronze
from farelake.operators.frames import empty_frame
from farelake.operators.joins import semi_join_groups
from farelake.period import Month, in_months, distinct_months, rows_per_month
from farelake.schemas import AUDIT, DELIVERY_MONTH, EXTENDED_SOURCE, FILE_MONTH
from farelake.sources.file_tasks import SOUND
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.scratch import snapshot, temporary_snapshot

log = logging.getLogger(__name__)

REJECTED_FILES = "rejected_files"


def load(lake: Lakehouse, loaded_at: datetime | None = None) -> dict[Month, int]:
    """Overwrite bronze with the period's landing files and return the row count per file month.

    The landing files are scanned once, without a shuffle. The counts come from the written table.
    """
    return _publish(lake, lake.landing.read(lake.period), loaded_at)


def load_valid_files(
    lake: Lakehouse,
    months: Iterable[Month] | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Like :func:`load`, but skip unreadable files and files with an invalid schema instead of failing.

    Every file in ``months`` (default: the period) is first validated with a full read. Rejected files
    stay in the landing zone and are listed in ``bronze.rejected_files``. Returns each file's ``status``.
    """
    files_df = snapshot(
        lake.landing.files(lake.period if months is None else months, read_pages=True)
    )
    lake.publish(
        "bronze",
        REJECTED_FILES,
        files_df.filter(F.col("status") != SOUND).drop("layout"),
    )
    _publish(lake, lake.landing.read_files(files_df, f"status = '{SOUND}'"), loaded_at)
    return files_df.drop("layout")


def _publish(
    lake: Lakehouse, deliveries: Sequence[DataFrame], loaded_at: datetime | None
) -> dict[Month, int]:
    if deliveries:
        bronze_df = to_bronze(deliveries, EXTENDED_SOURCE, loaded_at)
    else:
        bronze_df = empty_frame(lake.spark, StructType([*EXTENDED_SOURCE, *AUDIT]))
    lake.bronze.replace(bronze_df)

    row_counts = rows_per_month(lake.bronze.read(), FILE_MONTH)
    log.info("bronze: %d rows read", sum(row_counts.values()))
    for month in lake.period:
        level = logging.INFO if month in row_counts else logging.WARNING
        log.log(
            level, "bronze: %d rows in file month %s", row_counts.get(month, 0), month
        )
    return row_counts


def append(
    lake: Lakehouse, deliveries: Sequence[DataFrame], loaded_at: datetime | None = None
) -> None:
    """Append whole deliveries to bronze, evolving its schema to include any new columns."""
    lake.bronze.append(to_bronze(deliveries, _source_schema(lake), loaded_at))


def load_new_files(
    lake: Lakehouse,
    deliveries: Sequence[DataFrame],
    loaded_at: datetime | None = None,
    *,
    file_months: Collection[Month] | None = None,
) -> None:
    """Append rows from source files that have not been loaded into bronze yet.

    Bronze's ``_source_file`` column tracks the loaded files. The append is atomic, so after an
    interruption a file is either fully loaded or is loaded again. When a file's path determines
    its month, as in the landing zone, pass ``file_months`` to check only those partitions.
    """
    if not deliveries:
        return
    incoming_df = to_bronze(deliveries, _source_schema(lake), loaded_at)
    if not lake.bronze.exists():
        lake.bronze.append(incoming_df)
        return
    existing_df = lake.bronze.read()
    if file_months is not None:
        existing_df = existing_df.filter(in_months(FILE_MONTH, file_months))
    loaded_files_df = existing_df.select("_source_file").distinct()
    new_files_df = (
        incoming_df.groupBy("_source_file")
        .count()
        .join(loaded_files_df, "_source_file", "left_anti")
    )
    with temporary_snapshot(new_files_df) as files_df:
        lake.bronze.append(
            semi_join_groups(incoming_df, files_df, ["_source_file"], "count")
        )


def overwrite_months(
    lake: Lakehouse,
    reissue_df: DataFrame,
    loaded_at: datetime | None = None,
    *,
    file_months: list[Month] | None = None,
) -> list[Month]:
    """Overwrite the file month partitions present in ``reissue_df`` and return those months.

    Pass ``file_months``, if known, to avoid scanning for them.
    """
    months = file_months or distinct_months(reissue_df, DELIVERY_MONTH)
    lake.bronze.replace_months(
        to_bronze([reissue_df], _source_schema(lake), loaded_at), months
    )
    return months


def month_counts(bronze_df: DataFrame) -> DataFrame:
    """Count bronze rows per file month."""
    return (
        bronze_df.groupBy(*FILE_MONTH)
        .agg(F.count("*").alias("qtd"))
        .orderBy(*FILE_MONTH)
    )


def _source_schema(lake: Lakehouse) -> StructType:
    """Return the schema that new rows must conform to: bronze's current schema without audit columns."""
    if not lake.bronze.exists():
        return EXTENDED_SOURCE
    return StructType(
        [field for field in lake.bronze.read().schema if field.name not in AUDIT.names]
    )

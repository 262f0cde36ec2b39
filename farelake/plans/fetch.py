"""Copy source files into the landing zone byte for byte and log every attempt.

The log uses the ``fetch_attempts`` schema, so the checks in :mod:`farelake.quality.files` can run
on it. It also determines which files to fetch, since an existing file may be incomplete.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.frames import literal_frame
from farelake.operators.joins import broadcast_if_small
from farelake.quality import files
from farelake.schemas import DELIVERY_MONTH, FETCH_ATTEMPTS
from farelake.sources.file_tasks import copy_files
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.landing import MANIFEST_SCHEMA
from farelake.sources.tables import Table


def monthly_manifest(lake: Lakehouse, url_pattern: str) -> DataFrame:
    """One file per month of the period, from a pattern such as ``.../{year}-{month:02d}.parquet``."""
    rows = [(url_pattern.format(**month._asdict()), *month) for month in lake.period]
    return literal_frame(lake.spark, rows, MANIFEST_SCHEMA)


def get_versions_as_of_run(versions_df: DataFrame, run_id: int) -> DataFrame:
    """Return each file's version as of ``run_id``, given a source mirror with one row per file version.

    Selects the latest ``from_run`` up to ``run_id``, breaking ties by the highest ``version_id``.
    """
    latest_id = F.max(F.struct("from_run", "version_id"))["version_id"].alias(
        "version_id"
    )
    latest_df = (
        versions_df.filter(F.col("from_run") <= run_id)
        .groupBy("url", *DELIVERY_MONTH)
        .agg(latest_id)
    )
    return versions_df.join(
        broadcast_if_small(latest_df.select("version_id")), "version_id", "left_semi"
    )


def landing_path(lake: Lakehouse) -> Column:
    """Build a manifest row's landing path from its sanitized file name and a hash of its full URL.

    The hash prevents file name collisions, and sanitizing avoids names that Spark treats as hidden.
    """
    file_name = F.regexp_extract("url", r"([^/?#]*?)(?:\.parquet)?(?:[?#].*)?$", 1)
    safe_name = F.regexp_replace(
        F.regexp_replace(file_name, r"[^\w-]+", "_"), "^_+", ""
    )
    return lake.landing.path_of(
        F.format_string("%.100s-%.32s.parquet", safe_name, F.sha2("url", 256))
    )


def fetch(lake: Lakehouse, manifest_df: DataFrame, *, verify: bool = True) -> Table:
    """Fetch the files (``url``, ``file_year``, ``file_month``) not yet landed and return the attempt log.

    URLs may point to a web server or any storage the executors can access; downloads are distributed
    across executors. A mirror's manifest may instead provide each file's ``content`` (null if missing)
    and ``expected_bytes``. A failed file is logged and retried on the next run without failing the
    others. If ``verify`` is false, even incomplete or invalid Parquet files are landed.
    """
    attempt_log = lake.table("bronze", "fetch_attempts")
    pending_df = manifest_df.withColumn("file_path", landing_path(lake))
    if attempt_log.exists():
        pending_df = pending_df.join(
            files.find_landed_files(attempt_log.read()), "file_path", "left_anti"
        )
    partitioned_df = pending_df.repartition(
        lake.spark.sparkContext.defaultParallelism, "file_path"
    )
    attempts_df = partitioned_df.dropDuplicates(["file_path"]).mapInArrow(
        partial(copy_files, verify=verify), FETCH_ATTEMPTS
    )
    attempt_log.append(
        attempts_df.withColumn("attempt_id", F.xxhash64("file_path", "started_at"))
    )
    return attempt_log

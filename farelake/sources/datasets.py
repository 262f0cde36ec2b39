"""Readers for the input datasets: one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake import schemas
from farelake.concurrency import run_concurrently

# Maximum micro-batch size for a file backlog, so an interruption loses at most one batch of work.
BATCH_BYTES = 2**40

# The deliveries that make up the regular feed, one table per file schema.
DELIVERIES = {
    "landing_wide": schemas.SOURCE,
    "landing_narrow": schemas.NARROW_LAYOUT,
    "landing_extended": schemas.EXTENDED_LAYOUT,
}

# Tables with a fixed schema skip schema inference from Parquet footers. A delivery's schema is
# chosen by the submitter, so it is inferred from its files.
_DATASET_SCHEMAS = {
    "bronze_trips": schemas.BRONZE,
    "trip_corrections": schemas.CORRECTIONS,
    "fetch_attempts": schemas.FETCH_ATTEMPTS,
    "taxi_zones": schemas.ZONES,
    "source_files": schemas.SOURCE_FILES,
}


def read(
    spark: SparkSession, data_dir: str, table: str, *, declared: bool = True
) -> DataFrame:
    """Read a table with its declared schema, or infer one if it has none or ``declared`` is false."""
    reader = (
        spark.read.schema(_DATASET_SCHEMAS[table])
        if declared and table in _DATASET_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{table}.parquet")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trip records ingested so far."""
    return read(spark, data_dir, "bronze_trips")


def deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the regular deliveries, each with its own schema."""
    return run_concurrently(
        spark, *(partial(read, spark, data_dir, table) for table in DELIVERIES)
    )


def stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream, using its declared schema."""
    schema = _DATASET_SCHEMAS.get(table) or StructType(
        [*DELIVERIES[table], *schemas.ORIGIN]
    )
    # A file stream requires a folder or a glob; this glob also matches a single file.
    return read_file_stream(spark, f"{data_dir}/{{{table}.parquet}}", schema)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
    **options: str,
) -> DataFrame:
    """Stream existing and new Parquet files under ``path`` with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, **options)
        .parquet(path)
    )

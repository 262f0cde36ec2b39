"""Helpers for building small DataFrames from parameters, such as calendars and job reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.functions.times import epoch_micros, from_micros
from farelake.period import Period


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of ``schema``, preserving column comments."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in schema
    )
    return spark.range(0).select(*null_columns)


def time_spine(spark: SparkSession, period: Period, interval_micros: int) -> DataFrame:
    """Return one row per interval (such as an hour or a day) from the period's start to its end.

    ``slot`` is the interval index, matching :func:`farelake.functions.times.slot`, and ``start`` is
    its start timestamp. Months that the period skips are included.
    """
    start_slot = epoch_micros(period.start) // interval_micros
    end_slot = epoch_micros(period.end) // interval_micros
    slots = spark.range(start_slot, end_slot, numPartitions=1)
    return slots.select(
        F.col("id").alias("slot"),
        from_micros(F.col("id") * interval_micros).alias("start"),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

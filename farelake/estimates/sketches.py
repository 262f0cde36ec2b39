"""Estimates from sketches: summaries of a few kilobytes that can be stored and merged.

Each scan task builds one sketch per month. Sketches are merged in two stages, within shards of tasks
and then across shards, so no single task receives a sketch from every other task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.period import Month, in_months
from farelake.schemas import FILE_MONTH, PICKUP, TRIP_KEY
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.tables import Table

PERCENTILES = (25, 50, 75, 90, 99)

# A KLL sketch of this size has a rank error below 0.1%.
_KLL_SIZE = 4096
# 2^15 HyperLogLog registers give a standard error of 0.6%.
_HLL_BITS = 15
_NUM_SHARDS = 256


def estimate_amount_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles per pickup month, with the all-months rollup as month 0."""
    shard_sketches = (
        _with_shard(trips)
        .groupBy(F.month(PICKUP).alias("trip_month"), "shard")
        .agg(
            F.count("*").alias("trips"),
            F.kll_sketch_agg_double("total_amount", _KLL_SIZE).alias("sketch"),
        )
    )
    merged_sketches = shard_sketches.rollup("trip_month").agg(
        F.sum("trips").alias("trips"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    estimates = F.arrays_zip(
        F.lit(list(percentiles)).alias("percent"), quantiles.alias("amount")
    )
    exploded = merged_sketches.fillna({"trip_month": 0}).select(
        "trip_month", "trips", F.inline(estimates)
    )
    return exploded.select("trip_month", "percent", "trips", "amount")


def build_key_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the trip keys for each file month."""
    # xxhash64 skips nulls, so include a null indicator for each key column.
    key_hash = F.xxhash64(*TRIP_KEY, *map(F.isnull, TRIP_KEY))
    shard_sketches = (
        _with_shard(bronze)
        .groupBy(*FILE_MONTH, "shard")
        .agg(
            F.count("*").alias("qtd"),
            F.hll_sketch_agg(key_hash, _HLL_BITS).alias("sketch"),
        )
    )
    return shard_sketches.groupBy(*FILE_MONTH).agg(
        F.sum("qtd").alias("qtd"), F.hll_union_agg("sketch").alias("sketch")
    )


def store_key_sketches(
    lake: Lakehouse, bronze: DataFrame, months: Iterable[Month] | None = None
) -> Table:
    """Write sketches for all file months, or read and overwrite only the ``months`` partitions."""
    table = lake.table("bronze", "trip_key_sketches", FILE_MONTH)
    if months is None:
        table.replace(build_key_sketches(bronze))
    else:
        months = list(months)
        table.replace_months(
            build_key_sketches(bronze.filter(in_months(FILE_MONTH, months))), months
        )
    return table


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct trip key counts from one sketch per file month."""
    running_window = Window.orderBy(*FILE_MONTH).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        *FILE_MONTH,
        "qtd",
        F.hll_sketch_estimate("sketch").alias("month_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
            "cumulative_keys"
        ),
    )


def _with_shard(df: DataFrame) -> DataFrame:
    return df.withColumn("shard", F.spark_partition_id() % _NUM_SHARDS)

"""Count-based estimates that use map-side aggregation to keep shuffles small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.schemas import PICKUP, ROUTE

# Sample large groups of identical trips in blocks of this size to spread the work across tasks.
_DRAWS_PER_BLOCK = 2**16


def heavy_hitter_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes that account for at least ``min_share`` of the trips with both zones present.

    Route cardinality is low, so exact counts cost no more than a frequent-items sketch would
    and have no error.
    """
    route_counts = (
        trips.dropna(subset=list(ROUTE))
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("est_trips"))
    )
    total_trips = route_counts.agg(F.sum("est_trips")).scalar()
    return route_counts.withColumn("total_trips", total_trips).filter(
        F.col("est_trips") / F.col("total_trips") >= min_share
    )


def sampled_monthly_amount(
    trips: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each month's mean amount and its standard error at a sampling rate of ``1 / one_in``.

    Trips have no id to hash, and duplicate rows must be sampled independently. Trips with the same
    month and amount are interchangeable, so each group is counted and numbered, and the sequence
    number is included in the sampling hash. This makes the sample independent of row order and
    file layout.
    """
    amount_counts = trips.groupBy(
        F.month(PICKUP).alias("trip_month"), "total_amount"
    ).count()
    blocks = amount_counts.selectExpr(
        "*", f"explode(sequence(1L, count, {_DRAWS_PER_BLOCK})) AS first"
    )
    row_number_expr = f"explode(sequence(first, least(first + {_DRAWS_PER_BLOCK - 1}, count))) AS number"
    is_sampled = (
        f"pmod(xxhash64(trip_month, total_amount, number, {seed}), {one_in}) = 0"
    )
    return (
        blocks.repartition("trip_month", "total_amount", "first")
        .selectExpr("trip_month", "total_amount", row_number_expr)
        .selectExpr("trip_month", f"if({is_sampled}, total_amount, NULL) AS drawn")
        .groupBy("trip_month")
        .agg(
            F.count("*").alias("trips"),
            F.count("drawn").alias("sample_trips"),
            F.avg("drawn").alias("est_amount"),
            F.try_divide(F.stddev_samp("drawn"), F.sqrt(F.count("drawn"))).alias(
                "std_error"
            ),
        )
    )

"""Outlier detection for trips that pass cleaning but are unusually expensive for their route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import broadcast_if_small
from farelake.operators.ordered import order_statistics
from farelake.quality.violations import AMOUNT_TOLERANCE
from farelake.schemas import ROUTE, TRIP_KEY
from farelake.sources.scratch import snapshot


def find_route_outliers(
    trips: DataFrame, min_trips: int = 5, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return trips whose total amount exceeds ``q3 + iqr_multiplier * IQR`` for their route.

    Quartiles are exact, and routes with fewer than ``min_trips`` trips are skipped. Route statistics
    are materialized first, so trips are shuffled only if there are too many routes to broadcast.
    """

    def get_quartile_ranks(n: Column) -> dict[str, Column]:
        return {"q1": F.ceil(n / 4), "q3": F.ceil(3 * n / 4)}

    trips_with_route = trips.dropna(subset=list(ROUTE))
    route_stats = order_statistics(
        trips_with_route, ROUTE, "total_amount", get_quartile_ranks
    )
    eligible_routes = snapshot(
        route_stats.filter(F.col("n") >= min_trips).withColumnRenamed(
            "n", "route_trips"
        )
    )
    upper_fence = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    return (
        trips_with_route.join(broadcast_if_small(eligible_routes), list(ROUTE))
        .filter(F.col("total_amount") - upper_fence > AMOUNT_TOLERANCE)
        .select(*ROUTE, *TRIP_KEY, "total_amount", "route_trips", "q1", "q3")
    )

"""Trip metrics by zone and route.

The data is skewed: one airport has a tenth of all pickups. Trips are therefore aggregated to one
row per zone or route before joining the zone lookup or applying a window function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.times import HOUR, MINUTE, SECOND, to_micros, seconds_between
from farelake.operators import networks
from farelake.schemas import DROPOFF, PICKUP, ROUTE
from farelake.sources.scratch import snapshot

# Durations outside this range, in seconds, are treated as meter faults.
PLAUSIBLE_DURATION_SECONDS = (60, 10_800)

BOTH_ZONES_KNOWN = "PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"


def zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return monthly trips and revenue per pickup zone, including zones missing from the lookup."""
    totals = trips.groupBy("trip_month", "PULocationID").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    return totals.join(
        zones, F.col("PULocationID") == F.col("location_id"), "left"
    ).selectExpr(
        "trip_month",
        "PULocationID",
        "location_id IS NOT NULL AS known_zone",
        "district",
        "zone_name",
        "trips",
        "revenue",
        "revenue / trips AS avg_total_amount",
        "try_divide(revenue, sum(revenue) OVER (PARTITION BY trip_month)) AS revenue_share",
    )


def top_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the busiest routes per month and pickup district, with their average amount and duration."""
    routes = trips.groupBy("trip_month", *ROUTE).agg(
        F.count("*").alias("trips"),
        F.avg("total_amount").alias("avg_total_amount"),
        (F.avg(to_micros(DROPOFF) - to_micros(PICKUP)) / MINUTE).alias("avg_minutes"),
    )
    origins = zones.selectExpr(
        "location_id AS PULocationID", "district", "zone_name AS pickup_zone"
    )
    destinations = zones.selectExpr(
        "location_id AS DOLocationID", "zone_name AS dropoff_zone"
    )
    rank_window = Window.partitionBy("trip_month", "district").orderBy(
        F.desc("trips"), *ROUTE
    )
    return (
        routes.join(origins, "PULocationID")
        .join(destinations, "DOLocationID")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "trip_month",
            "district",
            "place",
            *ROUTE,
            "pickup_zone",
            "dropoff_zone",
            "trips",
            "avg_total_amount",
            "avg_minutes",
        )
    )


def next_pickup_wait(trips: DataFrame) -> DataFrame:
    """Count dropoffs followed by a pickup within an hour, with the average wait, by zone and hour of day.

    This is an as-of join implemented as a sweep line. A matching pickup falls in the dropoff's clock
    hour or the next, so events are partitioned by zone and hour, with the next hour's first pickup
    appended to each partition. Events with the same timestamp are pre-aggregated. Dropoffs and
    pickups are read by separate tasks, so the aggregation holds one entry per trip rather than two.
    """
    times = trips.select(
        *ROUTE, to_micros(PICKUP).alias("pickup"), to_micros(DROPOFF).alias("dropoff")
    )
    dropoffs = times.selectExpr(
        "DOLocationID", f"dropoff div {HOUR}", "dropoff", "1", "CAST(NULL AS BIGINT)"
    )
    pickups = times.selectExpr(f"""stack(2,
            PULocationID, pickup div {HOUR}, pickup, 0, pickup,
            PULocationID, pickup div {HOUR} - 1, pickup div {HOUR} * {HOUR}, 0, pickup
        ) AS (location_id, slot, instant, dropoffs, pickup)""")
    events = (
        pickups.union(dropoffs)
        .filter("location_id IS NOT NULL")
        .groupBy("location_id", "slot", "instant")
        .agg(F.sum("dropoffs").alias("dropoffs"), F.min("pickup").alias("pickup"))
    )
    desc_window = Window.partitionBy("location_id", "slot").orderBy(F.desc("instant"))
    wait = F.min("pickup").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    ) - F.col("instant")
    matched_dropoffs = F.when(F.col("wait") <= HOUR, F.col("dropoffs")).otherwise(0)
    return (
        events.withColumn("wait", wait)
        .filter("dropoffs > 0")
        .groupBy("location_id", (F.col("slot") % 24).cast("int").alias("dropoff_hour"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.sum(matched_dropoffs).alias("followed"),
            F.try_divide(
                F.sum(F.col("wait") / SECOND * matched_dropoffs),
                F.sum(matched_dropoffs),
            ).alias("avg_wait_seconds"),
        )
    )


def zone_page_rank(trips: DataFrame) -> DataFrame:
    """Rank zones by PageRank on the route graph, with edges weighted by trip count."""
    routes = trips.filter(BOTH_ZONES_KNOWN).groupBy(*ROUTE).count()
    edges = snapshot(routes.toDF("source", "target", "weight"))
    traffic = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leave, arrive)"
        )
        .groupBy("node")
        .agg(F.sum("leave").alias("departures"), F.sum("arrive").alias("arrivals"))
    )
    return traffic.join(networks.page_rank(edges), "node").withColumnRenamed(
        "node", "location_id"
    )


def shortest_travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest paths using median durations of routes with at least ``min_trips`` trips."""
    duration_counts = (
        trips.filter("PULocationID != DOLocationID")
        .select(*ROUTE, seconds_between(PICKUP, DROPOFF).alias("seconds"))
        .filter(F.col("seconds").between(*PLAUSIBLE_DURATION_SECONDS))
        .groupBy(*ROUTE, "seconds")
        .count()
    )
    # Each route has at most one row per second in the plausible range, so window partitions stay small.
    route_window = Window.partitionBy(*ROUTE)
    cumulative = F.sum("count").over(route_window.orderBy("seconds"))
    total = F.sum("count").over(route_window)
    edges = snapshot(
        duration_counts.withColumns({"upto": cumulative, "total": total})
        .filter((F.col("total") >= min_trips) & (2 * F.col("upto") >= F.col("total")))
        .groupBy(*ROUTE)
        .min("seconds")
        .toDF("source", "target", "length")
    )
    direct_times = edges.withColumnRenamed("length", "direct_seconds")
    return (
        networks.shortest_paths(edges)
        .join(direct_times, ["source", "target"], "left")
        .toDF("from_zone", "to_zone", "seconds", "legs", "direct_seconds")
    )

"""Zone demand models: an hourly forecast and clustering by hour-of-day profile.

Both aggregate the trips once up front; later steps process only a few rows per zone.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.times import HOUR, epoch_micros, from_micros, to_micros, slot
from farelake.period import Month, Period
from farelake.schemas import PICKUP
from farelake.sources.scratch import snapshot

_HOURS_PER_WEEK = 7 * 24
# The epoch fell on a Thursday, this many hours into a week that starts on Monday.
_EPOCH_HOUR_OF_WEEK = 3 * 24

# Prior strength: a zone's hourly count outweighs the citywide pattern above this many expected trips.
_PRIOR_TRIPS = 4.0
# Degrees of freedom of the Student's t distribution that models week-to-week variation in an hour.
_TAIL_DEGREES_OF_FREEDOM = 50


def forecast(trips: DataFrame, zones: DataFrame, period: Period) -> DataFrame:
    """Return forecast and actual pickups for every zone and hour of the period's last month."""
    hourly = trips.groupBy(
        F.col("PULocationID").alias("location_id"), F.window(PICKUP, "1 hour")
    ).count()
    counts = snapshot(
        hourly.select(
            "location_id", slot(to_micros("window.start"), HOUR).alias("slot"), "count"
        )
    )
    forecast_slots = _hour_slots(period.last)
    training_slots = [
        hour_slot
        for month in period
        if month != period.last
        for hour_slot in _hour_slots(month)
    ]
    rates = weekly_rates(
        counts.filter(F.col("slot") < forecast_slots.start), zones, training_slots
    )
    return (
        _explode_range_per_zone(zones, forecast_slots, "slot")
        .withColumn("hour_of_week", _hour_of_week(F.col("slot")))
        .join(rates, ["location_id", "hour_of_week"])
        .join(counts, ["location_id", "slot"], "left")
        .select(
            "location_id",
            from_micros(F.col("slot") * HOUR).alias("hour_start"),
            F.zeroifnull("count").alias("actual_trips"),
            F.col("rate").alias("forecast_trips"),
        )
    )


def weekly_rates(
    counts: DataFrame, zones: DataFrame, observed_slots: list[int]
) -> DataFrame:
    """Estimate expected pickups per zone and hour of week from hourly counts per zone.

    The baseline is the zone's share of the citywide weekly pattern. It is scaled by the zone's
    observed-to-expected ratio for that hour of day, separately for weekdays and weekends. The ratio
    is shrunk towards 1 so that low-volume zones do not overfit.
    """
    week_counts = [0] * _HOURS_PER_WEEK
    for hour_slot in observed_slots:
        week_counts[(hour_slot + _EPOCH_HOUR_OF_WEEK) % _HOURS_PER_WEEK] += 1
    num_weeks = F.expr(f"array{tuple(week_counts)}[hour_of_week]")

    weekly = _recurring_trips(
        counts.withColumn("hour_of_week", _hour_of_week(F.col("slot"))), num_weeks
    )
    zone_hours = _explode_range_per_zone(
        zones, range(_HOURS_PER_WEEK), "hour_of_week"
    ).join(weekly, ["location_id", "hour_of_week"], "left")
    zone_window = Window.partitionBy("location_id")
    hour_window = Window.partitionBy("hour_of_week")
    profile_window = Window.partitionBy(
        "location_id", F.expr("hour_of_week % 24"), F.expr("hour_of_week >= 120")
    )
    zone_share = F.try_divide(
        F.sum("trips").over(zone_window), F.sum("city").over(zone_window)
    )
    adjustment = (F.sum("trips").over(profile_window) + _PRIOR_TRIPS) / (
        F.sum("usual").over(profile_window) + _PRIOR_TRIPS
    )
    rate = F.zeroifnull(F.try_divide(F.col("usual") * adjustment, num_weeks))
    return (
        zone_hours.fillna({"trips": 0})
        .withColumn("city", F.sum("trips").over(hour_window))
        .withColumn("usual", F.col("city") * zone_share)
        .select("location_id", "hour_of_week", rate.alias("rate"))
    )


def _recurring_trips(counts: DataFrame, num_weeks: Column) -> DataFrame:
    """Estimate a robust total of ``trips`` over ``num_weeks`` for each zone and hour of week.

    The weekly level is the mean of the unclipped counts under a heavy-tailed loss, computed with one
    reweighting step from their geometric mean. Weekly peaks of any size are preserved, while a
    single outlier week, such as a burst of duplicates, is downweighted.
    """

    def weight_sql(count: str) -> str:
        return f"(1 / ({_TAIL_DEGREES_OF_FREEDOM} + pow({count} + 1 - typical, 2) / (typical + typical * typical)))"

    keys = ("location_id", "hour_of_week")
    geometric_mean = F.exp(
        F.try_divide(F.sum(F.log1p("count")).over(Window.partitionBy(*keys)), num_weeks)
    )
    total_weight = (
        f"sum({weight_sql('count')}) + (weeks - count(*)) * {weight_sql('0')}"
    )
    return (
        counts.withColumns({"typical": geometric_mean, "weeks": num_weeks})
        .groupBy(*keys, "typical", "weeks")
        .agg(
            F.expr(
                f"weeks * sum(count * {weight_sql('count')}) / ({total_weight}) AS trips"
            )
        )
        .select(*keys, "trips")
    )


def cluster_zones_by_hourly_profile(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 30, max_attempts: int = 10
) -> DataFrame:
    """Cluster pickup zones by their share of trips per hour of day, using k-means.

    The result includes each zone's peak hour and distance from its centroid. If k-means produces
    an empty cluster, it is retried with a different seed.
    """
    counts = (
        trips.filter("PULocationID IS NOT NULL")
        .groupBy("PULocationID", F.hour(PICKUP).alias("hour"))
        .count()
        .groupBy("PULocationID")
        .agg(
            F.sum("count").alias("trips"),
            F.expr("map_from_entries(collect_list((hour, count))) AS n"),
        )
    )
    profiles = snapshot(
        counts.filter(F.col("trips") >= min_trips)
        .selectExpr(
            "PULocationID",
            "trips",
            "transform(sequence(0, 23), h -> nvl(n[h], 0) / trips) AS p",
        )
        .withColumn("peak_hour", F.expr("int(array_position(p, array_max(p)) - 1)"))
    )
    zone_columns = ("PULocationID", "trips", "peak_hour")
    k = profiles.select("p").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.selectExpr(*zone_columns, "0 AS cluster", "0D AS distance")

    features = profiles.withColumn("features", array_to_vector("p"))
    for seed in range(max_attempts):
        model = KMeans(
            k=k, seed=seed, maxIter=300, tol=1e-9, predictionCol="cluster"
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    else:
        raise RuntimeError(
            f"k-means left a cluster empty in all {max_attempts} attempts"
        )
    centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
    squared_diffs = F.zip_with(
        "p", centroids[F.col("cluster")], lambda x, y: (x - y) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return model.transform(features).select(
        *zone_columns, "cluster", distance.alias("distance")
    )


def _hour_slots(month: Month) -> range:
    return range(epoch_micros(month.start) // HOUR, epoch_micros(month.end) // HOUR)


def _hour_of_week(hour_slot: Column) -> Column:
    return (hour_slot + _EPOCH_HOUR_OF_WEEK) % _HOURS_PER_WEEK


def _explode_range_per_zone(zones: DataFrame, values: range, alias: str) -> DataFrame:
    return zones.selectExpr(
        "location_id", f"explode(sequence({values[0]}L, {values[-1]}L)) AS {alias}"
    )

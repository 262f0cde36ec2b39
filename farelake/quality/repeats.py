"""Find records that describe the same trip: exact duplicates, refunds and resent near-duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import is_finite
from farelake.functions.times import MINUTE, SECOND, from_micros, to_micros, slot
from farelake.operators.cleaning import cast_required_columns
from farelake.operators.components import connected_components
from farelake.operators.joins import join_spread, possible_matches, semi_join_groups
from farelake.schemas import (
    DROPOFF,
    LOADED_AT,
    PICKUP,
    REQUIRED,
    ROUTE,
    SOURCE,
    TRIP_KEY,
)
from farelake.sources.scratch import snapshot

_VENDOR_ROUTE_KEY = ("VendorID", *ROUTE)
_TIME_BUCKET_SIZE = 10 * MINUTE

# (pickup, dropoff) offsets from a grid cell to itself and its forward neighbors.
_NEIGHBOR_CELL_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def find_duplicate_groups(bronze: DataFrame) -> DataFrame:
    """Count the rows, source files, loads and variants of the other columns for each duplicated trip.

    Duplicates are first identified on the five required columns alone, so the three distinct counts
    only run on that small subset of rows.
    """
    other_columns = [name for name in SOURCE.names if name not in REQUIRED.names]
    duplicate_keys = (
        cast_required_columns(bronze)
        .groupBy(*REQUIRED.names)
        .count()
        .filter("count > 1")
    )
    trips = cast_required_columns(
        bronze, "_source_file", LOADED_AT, F.struct(*other_columns).alias("variant")
    )
    return (
        semi_join_groups(trips, snapshot(duplicate_keys), REQUIRED.names, "count")
        .groupBy(*REQUIRED.names)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("_source_file").alias("files"),
            F.count_distinct(LOADED_AT).alias("loads"),
            F.count_distinct("variant").alias("variants"),
        )
    )


def match_refunds(bronze: DataFrame) -> DataFrame:
    """Report, for each distinct refund, whether and when a charge of the opposite amount was loaded.

    Refunds are rare, so they are materialized first and only candidate charges are shuffled.
    A refund and its charges have the same absolute amount, so a single aggregation matches them.
    """
    match_key = (*TRIP_KEY, *ROUTE, "total_amount")
    amount = F.col("total_amount")
    eligible_trips = bronze.filter(
        F.isnotnull(PICKUP) & F.isnotnull(DROPOFF) & is_finite("total_amount")
    )
    columns = *TRIP_KEY, *ROUTE, LOADED_AT, (-F.abs(amount)).alias("total_amount")
    refunds = snapshot(eligible_trips.filter(amount < 0).select(*columns))
    charges = eligible_trips.filter(amount > 0).select(*columns)
    candidate_charges = possible_matches(
        charges, refunds.select(*match_key), refunds.count()
    )
    return (
        refunds.selectExpr("*", "false AS is_charge")
        .union(candidate_charges.selectExpr("*", "true"))
        .groupBy(*match_key)
        .agg(
            F.bool_or("is_charge").alias("matched"),
            F.min(F.when(~F.col("is_charge"), F.col(LOADED_AT))).alias(
                "refund_loaded_at"
            ),
            F.min(F.when(F.col("is_charge"), F.col(LOADED_AT))).alias(
                "charge_loaded_at"
            ),
        )
        .filter("refund_loaded_at IS NOT NULL")
    )


def cluster_near_duplicates(
    bronze: DataFrame, tolerance: int = 5 * SECOND
) -> DataFrame:
    """Cluster near-duplicate records that have the same vendor and route.

    Records match when both their pickup and dropoff times are within ``tolerance``, and clustering
    is transitive. To avoid pairwise comparison, a sort by time filters out the many records with no
    close neighbor and groups consecutive matches into runs. A grid index finds the remaining edges
    between runs, and the connected components of that graph are the clusters.
    """
    records = (
        bronze.select(*_VENDOR_ROUTE_KEY, PICKUP, DROPOFF)
        .dropna()
        .distinct()
        .select(
            *_VENDOR_ROUTE_KEY,
            to_micros(PICKUP).alias("pickup"),
            to_micros(DROPOFF).alias("dropoff"),
        )
    )
    runs = snapshot(_runs(records, tolerance))
    components = connected_components(_build_edges_between_runs(runs, tolerance))
    members = join_spread(
        runs, components.toDF("run", "component"), ["run"], "left"
    ).select(
        *_VENDOR_ROUTE_KEY,
        "pickup",
        "dropoff",
        F.coalesce("component", "run").alias("cluster"),
    )
    clusters = members.groupBy("cluster").agg(
        F.min(F.struct("pickup", "dropoff")).alias("first"),
        F.count("*").alias("cluster_size"),
    )
    return join_spread(
        members, snapshot(clusters.filter("cluster_size > 1")), ["cluster"], "inner"
    ).select(
        *_VENDOR_ROUTE_KEY,
        from_micros(F.col("pickup")).alias(PICKUP),
        from_micros(F.col("dropoff")).alias(DROPOFF),
        from_micros(F.col("first.pickup")).alias("first_pickup"),
        from_micros(F.col("first.dropoff")).alias("first_dropoff"),
        "cluster_size",
    )


def _runs(records: DataFrame, tolerance: int) -> DataFrame:
    """Return candidate near-duplicates, each labeled with the first record of its ``run``.

    Records are sorted per vendor and route within short pickup and dropoff time buckets. Records
    near a bucket boundary are always kept because they may have a match in an adjacent bucket.
    """
    pickup = F.col("pickup")
    dropoff = F.col("dropoff")
    bucket_window = Window.partitionBy(
        *_VENDOR_ROUTE_KEY, "pickup_block", "dropoff_block"
    ).orderBy("pickup", "dropoff")
    near_previous = pickup - F.lag(pickup).over(bucket_window) <= tolerance
    near_next = F.lead(pickup).over(bucket_window) - pickup <= tolerance
    in_interior = [
        F.pmod(time, F.lit(_TIME_BUCKET_SIZE)).between(
            tolerance, _TIME_BUCKET_SIZE - tolerance - 1
        )
        for time in (pickup, dropoff)
    ]
    near_boundary = ~(in_interior[0] & in_interior[1])
    continues_run = near_previous & (
        F.abs(dropoff - F.lag(dropoff).over(bucket_window)) <= tolerance
    )
    run_start = F.when(
        ~F.col("continues").eqNullSafe(True),
        F.struct(*_VENDOR_ROUTE_KEY, "pickup", "dropoff"),
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        records.withColumns(
            {
                "pickup_block": slot(pickup, _TIME_BUCKET_SIZE),
                "dropoff_block": slot(dropoff, _TIME_BUCKET_SIZE),
            }
        )
        .withColumns(
            {
                "near": near_previous | near_next | near_boundary,
                "continues": continues_run,
            }
        )
        .filter("near")
        .select(
            *records.columns,
            F.last(run_start, ignorenulls=True).over(running_window).alias("run"),
        )
    )


def _build_edges_between_runs(runs: DataFrame, tolerance: int) -> DataFrame:
    """Build edges that connect exactly the runs linked by matching records, at most five per record.

    On a pickup-by-dropoff grid with cell size ``tolerance``, all records in a cell match each other,
    so one edge between two neighboring cells is enough. For each offset, the records in the neighbor
    cell (targets) are shifted back by the tolerance. A record in the current cell (probe) matches
    any target that then lies at or before it on both axes. Sorting on one axis with a running
    minimum on the other finds such a target if one exists.
    """

    def build_sweep_entry(dx: int, dy: int, *, is_probe: bool) -> Column:
        shift = 0 if is_probe else 1
        return F.expr(f"""struct(
                {dx} AS dx, {dy} AS dy, {is_probe} AS probe,
                pickup_cell - {dx * shift} AS column, dropoff_cell - ({dy * shift}) AS row,
                {dx} * pickup - {abs(dx) * shift * tolerance} AS x,
                {dy} * dropoff - {abs(dy) * shift * tolerance} AS y
            )""")

    entries = [
        build_sweep_entry(*offset, is_probe=is_probe)
        for offset in _NEIGHBOR_CELL_OFFSETS
        for is_probe in (False, True)
    ]
    cell_columns = {
        f"{time}_cell": slot(F.col(time), tolerance) for time in ("pickup", "dropoff")
    }
    sweep_window = Window.partitionBy(
        *_VENDOR_ROUTE_KEY, "column", "row", "dx", "dy"
    ).orderBy("x", "probe")
    sweep_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    min_target = F.min(F.when(~F.col("probe"), F.struct("y", "run"))).over(sweep_window)
    return (
        runs.withColumns(cell_columns)
        .select(*_VENDOR_ROUTE_KEY, "run", F.inline(F.array(*entries)))
        .withColumn("target", min_target)
        .filter("probe AND target.y <= y")
        .selectExpr("run AS a", "target.run AS b")
    )

"""Rank the trips that pass cleaning by anomaly score.

Each trip is compared with its peer group on several signals, such as its distance against other
trips on the same route. Baselines use the median and an IQR-based spread, which are robust to
outliers in the group. Signals are log-scaled, so a 10x error has the same weight for short and
long trips; ``asinh`` is used because values may be zero or negative.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.times import seconds_between
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ordered import cumulative_counts
from farelake.schemas import CHARGE_COLUMNS, DROPOFF, PICKUP, ROUTE, TRIP_KEY
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.scratch import snapshot


class Signal(NamedTuple):
    """An anomaly signal: a SQL expression and the peer group it is compared against."""

    value: str
    peers: str


_TOTAL_CHARGES = " + ".join(f"coalesce({charge}, 0)" for charge in CHARGE_COLUMNS)
_TARIFF = "if(RatecodeID BETWEEN 1 AND 5, floor(RatecodeID), 0)"

# SQL expressions for the two integer grouping keys of each peer group type.
PEER_GROUPS = {
    "route": ROUTE,
    "length": ("floor(4 * log_miles)", _TARIFF),
    "payment": ("if(payment_type BETWEEN 1 AND 4, payment_type, 0)", _TARIFF),
}

SIGNALS = {
    "distance_for_route": Signal("log_miles", "route"),
    "duration_for_distance": Signal("log_minutes", "length"),
    "fare_for_distance": Signal("asinh(fare_amount)", "length"),
    "speed": Signal("log_miles - log_minutes", "payment"),
    "total_for_charges": Signal(
        f"asinh(total_amount) - asinh({_TOTAL_CHARGES})", "payment"
    ),
    "tip_for_fare": Signal(
        "greatest(asinh(tip_amount) - asinh(fare_amount / 4), 0)", "payment"
    ),
}

_OUTPUT_COLUMNS = (
    *TRIP_KEY,
    *ROUTE,
    "trip_distance",
    "seconds",
    "fare_amount",
    "total_amount",
)

# Weight of the global baseline as a pseudo-count, so small peer groups shrink towards it.
_PRIOR_PEERS = 3
_STAT_NAMES = ("size", "centre", "spread")
# Values are binned in 2% increments, and the spread is floored at 15% for low-variance groups.
_BIN_WIDTH = 0.02
_MIN_SPREAD = 0.15
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_peer_baselines(trips: DataFrame) -> DataFrame:
    """Return one row per peer group with the count, median and spread of each signal.

    Rows with null peer keys hold the global baseline. Values are binned and counted before the
    shuffle, so each window partition holds a histogram rather than individual trips.
    """

    def peer_key_sql(suffix: str) -> str:
        cases = (
            f"WHEN {i} THEN {signal.peers}_{suffix}"
            for i, signal in enumerate(SIGNALS.values())
        )
        return f"CASE number {' '.join(cases)} END AS peer_{suffix}"

    histogram = (
        _with_signals(trips)
        .selectExpr("*", f"posexplode(array({', '.join(SIGNALS)})) AS (number, value)")
        .selectExpr("number", peer_key_sql("a"), peer_key_sql("b"), "value")
        .filter(
            "abs(value) < double('inf') AND peer_a IS NOT NULL AND peer_b IS NOT NULL"
        )
        .groupBy(
            "number",
            "peer_a",
            "peer_b",
            (F.rint(F.col("value") / _BIN_WIDTH) * _BIN_WIDTH).alias("value"),
        )
        .count()
        .selectExpr(
            "number",
            "value",
            "count",
            "stack(2, peer_a, peer_b, NULL, NULL) AS (peer_a, peer_b)",
        )
        .groupBy("number", "peer_a", "peer_b", "value")
        .agg(F.sum("count").alias("count"))
    )
    group_window = Window.partitionBy("number", "peer_a", "peer_b")
    group_size = F.sum("count").over(group_window)
    derived_columns = {
        "signal": F.lit(list(SIGNALS))[F.col("number")],
        "peers": F.lit([signal.peers for signal in SIGNALS.values()])[F.col("number")],
        "size": group_size,
        "share": F.sum("count").over(group_window.orderBy("value")) / group_size,
    }
    q1, median, q3 = (
        F.expr(f"min(if(share >= {q}, value, NULL))") for q in (0.25, 0.5, 0.75)
    )
    spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
    return (
        histogram.withColumns(derived_columns)
        .groupBy("peers", "peer_a", "peer_b")
        .pivot("signal", list(SIGNALS))
        .agg(
            F.max("size").alias("size"), median.alias("centre"), spread.alias("spread")
        )
    )


def score(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each trip with its ``anomaly_score`` and top contributing signal, ``main_signal``.

    The score is the L2 norm of the signals' robust z-scores against their peer baselines, rounded
    to three decimals. Smaller peer groups are shrunk more strongly towards the global baseline.
    Signals with missing values are ignored.
    """
    global_baselines = {
        row.peers: row for row in baselines.filter("peer_a IS NULL").collect()
    }

    def smoothed_stat_sql(name: str, stat: str) -> str:
        global_row = global_baselines.get(SIGNALS[name].peers)
        prior = global_row and global_row[f"{name}_{stat}"]
        if prior is None:
            return "double(NULL)"
        weighted_stat = f"coalesce({name}_size * {name}_{stat}, 0)"
        group_size = f"coalesce({name}_size, 0)"
        return f"(({weighted_stat} + {_PRIOR_PEERS * prior}D) / ({group_size} + {_PRIOR_PEERS}))"

    df, baselines = _with_signals(trips), broadcast_if_small(baselines)
    for group in PEER_GROUPS:
        signal_names = [
            name for name, signal in SIGNALS.items() if signal.peers == group
        ]
        lookup = baselines.filter(F.col("peers") == group).selectExpr(
            f"peer_a AS {group}_a",
            f"peer_b AS {group}_b",
            *(f"{name}_{stat}" for name in signal_names for stat in _STAT_NAMES),
        )
        df = df.join(lookup, [f"{group}_a", f"{group}_b"], "left")
    z_scores = (
        f"abs({name} - {smoothed_stat_sql(name, 'centre')}) / {smoothed_stat_sql(name, 'spread')} AS {name}"
        for name in SIGNALS
    )
    finite_z_scores = (f"if({name} < double('inf'), {name}, 0)" for name in SIGNALS)
    l2_norm = (
        f"sqrt({' + '.join(f'pow(deviations[{i}], 2)' for i in range(len(SIGNALS)))})"
    )
    main_signal_index = "int(array_position(deviations, array_max(deviations)))"
    return (
        df.selectExpr(*_OUTPUT_COLUMNS, *z_scores)
        .selectExpr(
            *_OUTPUT_COLUMNS, f"array({', '.join(finite_z_scores)}) AS deviations"
        )
        .selectExpr(
            *_OUTPUT_COLUMNS,
            f"rint(1000 * {l2_norm}) / 1000 AS anomaly_score",
            f"element_at(array{tuple(SIGNALS)}, {main_signal_index}) AS main_signal",
        )
    )


def rank_anomalous_trips(lake: Lakehouse, trips: DataFrame) -> DataFrame:
    """Compute and publish the baselines, then rank all trips, with 1 as the most anomalous.

    Ties share a rank. Ranks are derived from cumulative counts per score, which avoids sorting the
    trips, and each trip is scored only once.
    """
    baselines = lake.publish("gold", "trip_norms", compute_peer_baselines(trips)).read()
    scored = snapshot(score(trips, baselines))
    counts = scored.groupBy("anomaly_score").count()
    ranks = cumulative_counts(counts, [], "anomaly_score", ["count"]).selectExpr(
        "anomaly_score", "count_total - count_upto + 1 AS anomaly_rank"
    )
    ranked = scored.join(broadcast_if_small(snapshot(ranks)), "anomaly_score", "left")
    return ranked.select(*scored.columns, "anomaly_rank")


def _with_signals(trips: DataFrame) -> DataFrame:
    """Select the output columns, signal values and peer group keys (``<group>_a``, ``<group>_b``)."""
    return (
        trips.withColumn("seconds", seconds_between(PICKUP, DROPOFF))
        .selectExpr(
            "*",
            "asinh(4 * trip_distance) AS log_miles",
            "asinh(seconds / 60) AS log_minutes",
        )
        .selectExpr(
            *_OUTPUT_COLUMNS,
            *(f"{signal.value} AS {name}" for name, signal in SIGNALS.items()),
            *(f"{key_a} AS {group}_a" for group, (key_a, _) in PEER_GROUPS.items()),
            *(f"{key_b} AS {group}_b" for group, (_, key_b) in PEER_GROUPS.items()),
        )
    )

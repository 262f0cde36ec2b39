"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import join_spread
from farelake.sources.scratch import SnapshotSeries


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its connected ``component``.

    Each component is identified by an arbitrary member node. Node IDs may be of any type.
    Self-loops are ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the lowest-hashed node among itself and its neighbours, using a new hash each time. The
    graph shrinks by a constant factor on average, so even a long chain takes O(log n) iterations.
    Each iteration is materialised, and adjacency lists are never collected.
    """
    edge_snapshots = SnapshotSeries()
    target_snapshots = SnapshotSeries()
    label_snapshots = SnapshotSeries()
    edges = edge_snapshots.store(edges.filter("a != b").distinct())
    labels = edges.select(
        F.col("a").alias("node"), F.col("a").alias("component")
    ).limit(0)
    for iteration in itertools.count():
        if edges.isEmpty():
            return labels
        if iteration == 0:
            labels = targets = label_snapshots.store(_merge_targets(edges, iteration))
        else:
            targets = target_snapshots.store(_merge_targets(edges, iteration))
            labels = label_snapshots.store(_relabel(labels, targets, "component"))
        edges = _relabel(_relabel(edges, targets, "a"), targets, "b")
        edges = edge_snapshots.store(edges.filter("a != b").distinct())


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = F.when(
        F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed)), F.col("a")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        min_hash_node.otherwise(F.col("b")).alias("to"),
    )
    return endpoints.groupBy("node").agg(
        F.min_by("to", F.xxhash64("to", F.lit(seed))).alias("component")
    )


def _relabel(df: DataFrame, targets: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets. The join key may be heavily skewed."""
    joined = join_spread(df, targets.toDF(column, "_target"), [column], "left")
    return joined.withColumn(column, F.coalesce("_target", column)).select(df.columns)

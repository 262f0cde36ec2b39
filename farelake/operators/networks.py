"""PageRank and shortest paths on a weighted directed graph of (``source``, ``target``) edges.

Both use iterative joins and checkpoint their state to the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import broadcast_if_small
from farelake.sources.scratch import SnapshotSeries, snapshot

# PageRank iterations per job, after which the scores are checkpointed and tested for convergence.
_STEPS_PER_JOB = 8


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``: its stationary probability in a random walk.

    With probability ``damping`` the walk follows an edge, chosen in proportion to its ``weight``.
    Otherwise, and from dangling nodes, it teleports to a random node. Iteration stops when the L1
    change in scores between consecutive jobs is below ``tolerance``.

    The teleport mass is computed once per job and held constant across its iterations. This
    preserves the fixed point and avoids a global aggregation in every iteration.
    """
    outflow_df = edges_df.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    node_ids_df = edges_df.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    nodes_df = snapshot(node_ids_df.join(outflow_df, "node", "left"))
    out_edges_df = edges_df.withColumnRenamed("source", "node").join(nodes_df, "node")
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    links_df = out_edges_df.selectExpr(
        "node", "target", f"{damping}D * weight / outflow AS share"
    )
    links_df = broadcast_if_small(
        snapshot(links_df.union(nodes_df.selectExpr("node", "node", "0D")))
    )

    snapshots = SnapshotSeries()
    node_count = nodes_df.count()
    scores_df = nodes_df.selectExpr("*", "1D AS score", "0D AS before")
    total_score = float(node_count)
    while node_count:
        scores_df = scores_df.withColumn("score", F.col("score") / total_score)
        stats_df = scores_df.selectExpr(
            "sum(abs(score - before))", "sum(if(outflow IS NULL, 0, score))"
        )
        delta, non_dangling_mass = stats_df.first()
        if delta < tolerance:
            break
        next_df = scores_df
        for _ in range(_STEPS_PER_JOB):
            inflow = next_df.join(links_df, "node").groupBy(
                F.col("target").alias("node")
            )
            next_df = inflow.agg(
                F.expr(
                    f"sum(share * score) + {(1 - damping * non_dangling_mass) / node_count}D AS score"
                )
            )
        scores_df = snapshots.store(
            next_df.join(
                scores_df.selectExpr("node", "outflow", "score AS before"), "node"
            )
        )
        total_score = scores_df.agg(F.sum("score")).first()[0]
    return scores_df.select("node", "score")


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` between distinct connected nodes, with ties broken by ``hops``.

    Edge lengths must be positive integers, and ``edges_df`` should be materialized. Each iteration
    extends the most recently improved paths by one edge, until no path improves.
    """
    steps_df = broadcast_if_small(
        edges_df.selectExpr("source AS via", "target", "length AS step")
    )
    paths_df = edges_df.filter("source != target").selectExpr(
        "source", "target", "length", "1 AS hops"
    )
    snapshots, current_hops = SnapshotSeries(), 1
    while True:
        extended_df = (
            paths_df.filter(F.col("hops") == current_hops)
            .withColumnRenamed("target", "via")
            .join(steps_df, "via")
            .filter("source != target")
            .selectExpr(
                "source", "target", "length + step AS length", "hops + 1 AS hops"
            )
        )
        best_path = F.min(F.struct("length", "hops")).alias("best")
        paths_df = (
            paths_df.unionByName(extended_df).groupBy("source", "target").agg(best_path)
        )
        paths_df = snapshots.store(paths_df.select("source", "target", "best.*"))
        current_hops += 1
        if paths_df.filter(F.col("hops") == current_hops).isEmpty():
            return paths_df

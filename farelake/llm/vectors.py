"""Distributed top-k vector search over tiles of bounded size.

Vectors are hash-partitioned by id into shards, and queries into blocks, so identical vectors do not
cause skew. Each task indexes one shard and searches it for one block of queries. Spark then merges
the per-shard results, shuffling at most k rows per query from each task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Takes a shard's vectors sorted by id, the query vectors, and each query's own row index in the
# shard (-1 if absent). Returns the query indices, row indices and scores of the matches.
TileSearch = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class TilingConfig:
    """Size limits for vector shards and query blocks.

    Each holds at most about ``components`` values, which bounds task memory. Larger sizes mean less
    replication in the shuffle. A table that would have fewer than ``min_shards`` shards is split
    further, down to ``min_rows`` rows per shard, to preserve parallelism.
    """

    components: int = 2**22
    min_shards: int = 16
    min_rows: int = 2048

    def parts(self, vectors: DataFrame, min_parts: int = 1) -> int:
        """Return the number of shards or blocks to split ``vectors`` into."""
        num_rows, num_components = vectors.selectExpr(
            "count(*)", "coalesce(sum(size(vector)), 0)"
        ).first()
        return max(
            math.ceil(num_components / self.components),
            min(min_parts, num_rows // self.min_rows + 1),
        )


def filter_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` (as doubles) from rows with an id and a non-empty, finite vector."""
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    all_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return vectors.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & all_finite)


def search_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    search: TileSearch,
    score_type: str,
    tiling: TilingConfig,
) -> DataFrame:
    """Run ``search`` on every tile and return the ``query_id``, ``vec_id`` and ``score`` of each match.

    Only vectors of the same dimension are compared. Duplicate ids keep the lexicographically
    smallest vector.
    """
    num_shards = tiling.parts(vectors, tiling.min_shards)
    num_blocks = tiling.parts(queries)
    # An explicit partition count stops AQE from coalescing tiles, which are small but expensive to process.
    num_partitions = min(
        num_shards * num_blocks,
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def group_by_tile(
        df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
    ) -> DataFrame:
        replicated = df.select(
            F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))).alias(replica_col),
            F.size("vector").alias("length"),
            # Re-alias to avoid ambiguous columns when queries and vectors come from the same table.
            *(F.col(name).alias(name) for name in ("id", "vector")),
        )
        return replicated.repartition(
            num_partitions, "shard", "block", "length"
        ).groupBy("shard", "block", "length")

    def process_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            arrow_type = pa.float64() if score_type == "double" else pa.int64()
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": arrow_type}
            ).empty_table()
        (ids, matrix), (query_ids, query_matrix) = _deduplicate_by_id(
            shard
        ), _deduplicate_by_id(block)
        positions = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
        query_idx, match_idx, scores = search(
            matrix, query_matrix, np.where(ids[positions] == query_ids, positions, -1)
        )
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": ids[match_idx],
                "score": scores,
            }
        )

    tiles = group_by_tile(vectors, "shard", num_shards, "block", num_blocks).cogroup(
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    )
    return tiles.applyInArrow(
        process_tile, f"query_id long, vec_id long, score {score_type}"
    )


def rank_top_k(matches: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` matches per query with a 1-based ``rank``, breaking ties by the smaller id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    unique_ids, first_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort(matrix.T[::-1])
        first_indices = order[np.unique(ids[order], return_index=True)[1]]
    return unique_ids, matrix[first_indices]

"""Approximate nearest neighbour search using one vantage-point tree per shard (Yianilos, 1993)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.vectors import (
    TilingConfig,
    filter_finite_vectors,
    rank_top_k,
    search_tiles,
)

# Widen bounds by this relative tolerance so that rounding errors never prune a tie.
_ROUNDING_TOLERANCE = 1e-9
_VANTAGE_CANDIDATES, _SPREAD_SAMPLE = 8, 64
_QUERY_BATCH_SIZE = 1024


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    relaxation: float = 2.0,
    leaf_size: int = 64,
    tiling: TilingConfig = TilingConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find ``k`` nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, Euclidean ``score``.

    A subtree is pruned if its triangle-inequality lower bound exceeds the current k-th distance
    divided by ``relaxation``. A value of 1 gives an exact search; otherwise the i-th distance
    returned is at most ``relaxation`` times the true one. Scores are exact, in double precision.

    A query never matches its own id, and ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned. Null ids, null or zero vectors, and vectors with null or non-finite
    components are dropped. Rows are deduplicated, only vectors of the same dimension are compared,
    other columns are ignored, and empty input gives an empty result.
    """
    if relaxation < 1 or min(k, leaf_size) < 1:
        raise ValueError("k, leaf_size and relaxation must be at least 1")

    def filter_valid(df: DataFrame) -> DataFrame:
        return filter_finite_vectors(df, id_col, vector_col).filter(
            F.exists("vector", lambda component: component != 0)
        )

    def search(
        points: np.ndarray, asked: np.ndarray, self_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tree = _build_tree(points, np.arange(len(points)), leaf_size)
        knn = _KnnSearch(points, asked, self_indices, k, relaxation)
        for start in range(0, len(asked), _QUERY_BATCH_SIZE):
            knn.run(tree, np.arange(start, min(start + _QUERY_BATCH_SIZE, len(asked))))
        is_match = knn.rows >= 0
        return np.nonzero(is_match)[0], knn.rows[is_match], knn.distances[is_match]

    return rank_top_k(
        search_tiles(
            filter_valid(vectors), filter_valid(queries), search, "double", tiling
        ),
        F.asc("score"),
        k,
    )


@dataclass(frozen=True)
class _Node:
    """An internal node: a vantage point and two subtrees, each with its min and max distance from it."""

    vantage: np.ndarray
    halves: tuple[_Node | np.ndarray, ...]
    shells: tuple[tuple[float, float], ...]


def _build_tree(
    points: np.ndarray, indices: np.ndarray, leaf_size: int
) -> _Node | np.ndarray:
    if len(indices) <= leaf_size:
        return indices
    sample = points[indices[:: max(len(indices) // _SPREAD_SAMPLE, 1)]]
    vantage = max(
        sample[-_VANTAGE_CANDIDATES:],
        key=lambda point: _euclidean_distances(sample, point).std(),
    )
    distances = _euclidean_distances(points[indices], vantage)
    # Split by rank rather than by value to keep the tree balanced when there are duplicate vectors.
    halves = np.array_split(np.argsort(distances, kind="stable"), 2)
    bounds = tuple((distances[half[0]], distances[half[-1]]) for half in halves)
    return _Node(
        vantage,
        tuple(_build_tree(points, indices[half], leaf_size) for half in halves),
        bounds,
    )


class _KnnSearch:
    """Batched k-NN tree traversal that tracks each query's current top-k ``rows`` and ``distances``."""

    def __init__(
        self,
        points: np.ndarray,
        queries: np.ndarray,
        self_indices: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self._points = points
        self._queries = queries
        self._own = self_indices
        self._relaxation = relaxation
        self.rows = np.full((len(queries), k), -1)
        self.distances = np.full((len(queries), k), np.inf)

    def run(self, tree: _Node | np.ndarray, asked: np.ndarray) -> None:
        """Search the tree for the query indices in ``asked``.

        Scan each query's own leaf for an initial search radius, then the other leaves within it.
        """
        self._scan_home(tree, asked)
        self._scan_others(tree, asked, np.zeros(len(asked)), np.ones(len(asked), bool))

    def _scan_home(self, node: _Node | np.ndarray, asked: np.ndarray) -> None:
        if isinstance(node, np.ndarray):
            self._scan(node, asked)
        elif len(asked):
            inside = (
                _euclidean_distances(self._queries[asked], node.vantage)
                <= node.shells[0][1]
            )
            for child, in_child in zip(node.halves, (inside, ~inside), strict=True):
                self._scan_home(child, asked[in_child])

    def _scan_others(
        self,
        node: _Node | np.ndarray,
        asked: np.ndarray,
        lower_bounds: np.ndarray,
        visited: np.ndarray,
    ) -> None:
        if isinstance(node, np.ndarray):
            self._scan(node, asked[~visited])
        elif len(asked):
            distances = _euclidean_distances(self._queries[asked], node.vantage)
            inside = distances <= node.shells[0][1]
            for child, (lo, hi), in_child in zip(
                node.halves, node.shells, (inside, ~inside), strict=True
            ):
                gap = np.maximum(
                    lo - distances, distances - hi
                ) - _ROUNDING_TOLERANCE * (distances + hi)
                child_bounds = np.fmax(lower_bounds, gap)
                in_range = child_bounds * self._relaxation <= self.distances[asked, -1]
                self._scan_others(
                    child,
                    asked[in_range],
                    child_bounds[in_range],
                    (visited & in_child)[in_range],
                )

    def _scan(self, leaf: np.ndarray, asked: np.ndarray) -> None:
        """Prefilter a leaf with a matrix product, then update the top-k using exact distances."""
        queries = self._queries[asked]
        points = self._points[leaf]
        sq_norms = (queries**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)
        pruned = (
            sq_norms * (1 - _ROUNDING_TOLERANCE) - 2 * queries @ points.T
            > self.distances[asked, -1:] ** 2
        )
        query_idx, point_idx = np.nonzero(~pruned & (leaf != self._own[asked, None]))
        active_queries, inverse = np.unique(query_idx, return_inverse=True)
        shape = len(active_queries), len(leaf)
        distances = np.full(shape, np.inf)
        rows = np.full(shape, -1)
        distances[inverse, point_idx], rows[inverse, point_idx] = (
            _euclidean_distances(queries[query_idx], points[point_idx]),
            leaf[point_idx],
        )

        asked = asked[active_queries]
        distances = np.hstack([self.distances[asked], distances])
        rows = np.hstack([self.rows[asked], rows])
        top_k = np.lexsort((rows, distances, rows < 0))[:, : self.rows.shape[1]]
        self.distances[asked] = np.take_along_axis(distances, top_k, 1)
        self.rows[asked] = np.take_along_axis(rows, top_k, 1)


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(((left - right) ** 2).sum(axis=1))

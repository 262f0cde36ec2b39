"""Exact top-k inner product search over an impact-ordered index (Anh and Moffat, 2006).

Each vector component is a posting in its dimension's posting list. Its impact is its value
quantized to one of a few levels, and postings in a list that share an impact form a segment.
Query batches are evaluated score-at-a-time: segments are processed in descending impact order,
updating one accumulator per query and vector.

Each vector's residual, from unprocessed segments and quantization error, has a known norm, so
Cauchy-Schwarz bounds every true score to an interval around its accumulator. A query terminates
early once these bounds leave only a few top-k candidates, which are then rescored with integer
arithmetic. There is no posting budget, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.vectors import (
    TilingConfig,
    filter_finite_vectors,
    rank_top_k,
    search_tiles,
)

# Impact thresholds, in descending order, that delimit the stages between early termination checks.
_IMPACT_LEVELS = (64, 16, 10, 7, 4, 0)
# A query terminates once its candidate count is at most this multiple of k.
_RESCORED_PER_RESULT = 8
_QUERY_BATCH_SIZE = 128
_LONG = np.iinfo(np.int64)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    scale: float = 1024,
    tiling: TilingConfig = TilingConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` matches for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each component x is quantized to floor(``scale`` * x), and the score is the inner product.
    Components and scores are clamped to the 64-bit integer range.

    A query never matches its own id, and ties are broken by the smaller id. If there are fewer than
    ``k`` candidates, all are returned. Rows with a null id are excluded, as are vectors that are
    null, empty or contain a null or non-finite component. Rows are deduplicated, only vectors of
    the same length are compared, other columns are ignored, and empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def quantize(df: DataFrame) -> DataFrame:
        scaled = F.transform("vector", lambda component: F.floor(component * scale))
        return filter_finite_vectors(df, id_col, vector_col).withColumn(
            "vector", scaled
        )

    def search(
        shard: np.ndarray, query_vectors: np.ndarray, self_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        index, matches = ImpactIndex(shard), []
        for offset in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            batch = slice(offset, offset + _QUERY_BATCH_SIZE)
            for query_idx, rows in index.possible_members(
                query_vectors[batch], self_rows[batch], k
            ):
                scores = _exact_scores(shard[rows], query_vectors[offset + query_idx])
                top_k = np.argsort(~scores, kind="stable")[:k]
                matches.append(
                    (
                        np.full(len(top_k), offset + query_idx),
                        rows[top_k],
                        scores[top_k],
                    )
                )
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    return rank_top_k(
        search_tiles(quantize(vectors), quantize(queries), search, "long", tiling),
        F.desc("score"),
        k,
    )


class ImpactIndex:
    """Posting segments for one shard of integer vectors, grouped into stages for early termination."""

    def __init__(self, vectors: np.ndarray) -> None:
        values = vectors.astype(np.float64)
        values /= max(np.abs(values).max() / _IMPACT_LEVELS[0], 1)
        impacts = np.rint(values).astype(np.int16)
        # Upper bound on the rounding error of the single-precision accumulators.
        rounding_error = (
            (values.shape[1] + 4)
            * np.finfo(np.float32).eps
            * (_norms(values) + _norms(impacts))
        )
        self._rows = len(vectors)
        self._stages = []
        for upper, lower in pairwise(_IMPACT_LEVELS):
            segments = _build_posting_segments(
                impacts, (np.abs(impacts) > lower) & (np.abs(impacts) <= upper)
            )
            residual_norms = _norms(
                values - np.where(np.abs(impacts) > lower, impacts, 0)
            )
            self._stages.append(
                (segments, (residual_norms + rounding_error).astype(np.float32))
            )

    def possible_members(
        self, queries: np.ndarray, self_rows: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and candidate rows guaranteed to contain its top ``k``.

        ``self_rows`` gives each query's own row, which is excluded, or a negative value if it has none.
        """
        active_queries = np.arange(len(queries))
        weights = np.ascontiguousarray(
            (queries / np.maximum(_norms(queries), 1)[:, None]).T, np.float32
        )
        accumulators = np.zeros((self._rows, len(queries)), np.float32)
        accumulators[self_rows[self_rows >= 0], active_queries[self_rows >= 0]] = (
            -np.inf
        )
        kth = max(self._rows - k, 0)

        for stage, (segments, margins) in enumerate(self._stages, 1):
            for impact, dimension, rows in segments:
                accumulators[rows] += impact * weights[dimension]
            scores = np.ascontiguousarray(accumulators.T)
            kth_lower_bound = np.partition(scores - margins, kth, axis=1)[:, kth, None]
            is_candidate = (scores + margins >= kth_lower_bound) & (scores > -np.inf)
            done = (is_candidate.sum(axis=1) <= _RESCORED_PER_RESULT * k) | (
                stage == len(self._stages)
            )
            yield from zip(
                active_queries[done].tolist(),
                map(np.flatnonzero, is_candidate[done]),
                strict=True,
            )
            if done.all():
                return
            active_queries = active_queries[~done]
            weights = weights.compress(~done, axis=1)
            accumulators = accumulators.compress(~done, axis=1)


def _build_posting_segments(
    impacts: np.ndarray, mask: np.ndarray
) -> list[tuple[int, int, np.ndarray]]:
    """Group the postings selected by ``mask`` into (impact, dimension, rows), by descending absolute impact."""
    rows, dimensions = np.nonzero(mask)
    values = impacts[rows, dimensions]
    order = np.lexsort((dimensions, values, -np.abs(values)))
    rows = rows[order]
    dimensions = dimensions[order]
    values = values[order]
    starts = np.flatnonzero(
        (np.diff(dimensions, prepend=-1) != 0) | (np.diff(values, prepend=0) != 0)
    )
    return list(
        zip(
            values[starts].tolist(),
            dimensions[starts].tolist(),
            np.split(rows, starts)[1:],
            strict=True,
        )
    )


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if _norms(vectors).max(initial=0) * _norms(query) < _LONG.max / 2:
        return vectors @ query
    return np.clip(
        vectors.astype(object) @ query.astype(object), _LONG.min, _LONG.max
    ).astype(np.int64)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64, copy=False), axis=-1)

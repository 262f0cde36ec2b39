"""Test nearest-neighbour and maximum inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from farelake.llm import impact, queries, vantage
from farelake.llm.vectors import TilingConfig
from farelake.operators.frames import literal_frame
from tests.llm.corpus import with_conflicting_columns

EACH_TILING = pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(components=100)], ids=["one", "many"]
)


def table(spark, rows):
    return literal_frame(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def brute_force_search(rows, is_query, cost_fn, keep_zero: bool) -> list[tuple]:
    vectors = {}
    for vec_id, vector in rows:
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        if vec_id is not None and is_finite and (keep_zero or any(vector)):
            vectors[vec_id] = min(vector, vectors.get(vec_id, vector))
    results = []
    for query_id in sorted(filter(is_query, vectors)):
        query_vector = vectors[query_id]
        costs = sorted(
            (cost_fn(query_vector, candidate), vec_id)
            for vec_id, candidate in vectors.items()
            if vec_id != query_id and len(candidate) == len(query_vector)
        )
        results += [
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(costs[:10], 1)
        ]
    return results


def brute_force_nearest(rows, is_query) -> list[tuple]:
    return brute_force_search(
        rows,
        is_query,
        lambda a, b: math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b))),
        keep_zero=False,
    )


def brute_force_top_scores(rows, is_query) -> list[tuple]:
    def negative_score(a, b) -> int:
        return -min(
            sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b)),
            2**63 - 1,
        )

    return [
        (*row[:3], -row[3])
        for row in brute_force_search(rows, is_query, negative_score, keep_zero=True)
    ]


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    """Return edge-case rows and points on a coarse grid to force ties; a third of the points are identical."""
    rng = np.random.default_rng(0)
    rows = [
        (
            vec_id,
            [0.5] * 4 if vec_id % 3 == 0 else (rng.integers(-4, 5, 4) / 4).tolist(),
        )
        for vec_id in range(-20, 580)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [-math.inf, 1.0, 1.0, 1.0],
    ]
    rows += [(1000 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)]
    other_dimension_rows = [
        (2000, [2.0**30, 2.0]),
        (2001, [2.0**30, 2.0]),
        (2002, [0.25, 1.0]),
        (3000, [1.0]),
    ]
    return [
        *rows,
        *rows[:30],
        (21, [-1.0] * 4),
        (None, [0.5] * 4),
        *other_dimension_rows,
    ]


@EACH_TILING
def test_search_is_exact_when_relaxation_is_one(spark, odd_rows, tiling):
    vectors_df = with_conflicting_columns(table(spark, odd_rows))
    result_df = vantage.nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        relaxation=1,
        leaf_size=4,
        tiling=tiling,
    )
    assert sorted(result_df.collect()) == brute_force_nearest(
        odd_rows, lambda vec_id: vec_id % 20 == 0
    )


def test_relaxed_search_is_approximate_within_relaxation_factor(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(1500, 3)).tolist()))
    vectors_df = table(spark, rows)
    results = sorted(
        vantage.nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id < 40"), relaxation=4, leaf_size=4
        ).collect()
    )
    ratios = [
        approx.score / exact[3]
        for approx, exact in zip(
            results, brute_force_nearest(rows, lambda vec_id: vec_id < 40), strict=True
        )
    ]
    assert 1.01 < max(ratios) <= 4


@EACH_TILING
def test_inner_products_are_exact_with_ties_edge_cases_and_overflow(
    spark, odd_rows, tiling
):
    vectors_df = with_conflicting_columns(table(spark, odd_rows))
    result_df = impact.top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), tiling=tiling
    )
    assert sorted(result_df.collect()) == brute_force_top_scores(
        odd_rows, lambda vec_id: vec_id % 20 == 0
    )


def test_index_prunes_most_vectors_before_rescoring():
    vectors = np.floor(np.random.default_rng(2).normal(size=(4000, 32)) * 200).astype(
        np.int64
    )
    candidates = dict(
        impact.ImpactIndex(vectors).possible_members(vectors[:20], np.full(20, -1), 10)
    )
    for query_id in range(20):
        top_k = np.argsort(-vectors @ vectors[query_id])[:10]
        assert (
            set(top_k) <= set(candidates[query_id]) and len(candidates[query_id]) <= 80
        )


@pytest.mark.parametrize(
    "search", [vantage.nearest_neighbours, impact.top_inner_products]
)
def test_empty_vectors_or_queries_return_no_results(spark, search):
    non_empty_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    assert (
        search(empty_df, non_empty_df).collect()
        == search(non_empty_df, empty_df).collect()
        == []
    )


def test_production_queries_agree_with_brute_force(spark, test_data):
    data_dir = test_data / "sf0.1"
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(data_dir / "embeddings.parquet").to_pylist()
    ]
    top_scores = queries.top_scoring_embeddings(spark, str(data_dir)).collect()
    assert sorted(top_scores) == brute_force_top_scores(
        rows, lambda vec_id: vec_id % 100 == 0
    )

    expected = {
        (query_id, vec_id): distance
        for query_id, _, vec_id, distance in brute_force_nearest(
            rows, lambda vec_id: vec_id % 100 == 0
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.nearest_embeddings(spark, str(data_dir)).collect()
    }
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-14)
        for pair in matched_pairs
    )

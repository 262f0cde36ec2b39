"""Tests that resharding preserves rows, balances bytes, minimizes data movement and rewrites few files."""

from __future__ import annotations

import itertools
import operator
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.llm import queries
from farelake.llm.flow import min_cost_flow
from farelake.llm.resharding import ShardedCorpus, plan_transfers, reshard
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, make_documents


def assert_contiguous_slots(rows) -> None:
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.integers(0, 3, 4)
    costs = rng.integers(0, 6, (4, 3))
    capacities = rng.multinomial(supplies.sum() + seed % 2, [1 / 3] * 3)
    flow = min_cost_flow(supplies, capacities, costs)
    assert (flow >= 0).all() and (flow.sum(axis=1) == supplies).all()
    assert (flow.sum(axis=0) <= capacities).all()

    sources = np.repeat(np.arange(4), supplies)
    assignments = (
        np.array(targets, int)
        for targets in itertools.product(range(3), repeat=len(sources))
    )
    feasible = (
        targets
        for targets in assignments
        if (np.bincount(targets, minlength=3) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, targets].sum() for targets in feasible
    )


def test_plan_transfers_scales_to_thousands_of_shards():
    sizes = dict(
        enumerate(np.random.default_rng(0).integers(10**9, 10**11, 2000).tolist())
    )
    capacity = sum(sizes.values()) // 2500 + 1
    transfers = plan_transfers(sizes, [capacity] * 2500, operator.ne)
    moved_bytes = sum(
        end - start for source, start, end, target in transfers if source != target
    )
    assert (
        moved_bytes == sum(max(size - capacity, 0) for size in sizes.values())
        and len(transfers) < 4500
    )


def test_min_cost_flow_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="hold 3 of 4"):
        min_cost_flow([4], [1, 2], np.ones((1, 2), int))


def test_changing_shard_count_moves_only_surplus_and_reuses_most_files(spark, tmp_path):
    rng = random.Random(0)
    corpus_dir = tmp_path / "corpus"
    corpus_dir.mkdir()
    for file_index in range(12):
        doc_ids = range(3000 * file_index, 3000 * file_index + rng.randint(1500, 3000))
        pq.write_table(
            pa.table(
                {"doc_id": doc_ids, "text": ["é" * rng.randrange(20) for _ in doc_ids]}
            ),
            corpus_dir / f"p [{file_index}]%.parquet",
        )
    corpus = ShardedCorpus.of_folder(spark, str(corpus_dir), 3)
    old_rows = {row.doc_id: row for row in corpus.read().collect()}

    for num_shards in (4, 2):
        old_sizes, old_files = corpus.shard_bytes(), {
            row.file for row in corpus.manifest.collect()
        }
        corpus = reshard(corpus, num_shards, str(tmp_path / f"to-{num_shards}"))
        rows, target_bytes = (
            corpus.read().collect(),
            sum(old_sizes.values()) / num_shards,
        )
        assert sorted(row[:2] for row in rows) == sorted(
            row[:2] for row in old_rows.values()
        )
        assert_contiguous_slots(rows)
        assert corpus.shard_bytes() == pytest.approx(
            dict.fromkeys(range(num_shards), target_bytes), abs=80
        )

        moved_bytes = sum(
            len(row.text.encode()) + 1
            for row in rows
            if row.shard != old_rows[row.doc_id].shard
        )
        surplus_bytes = sum(
            max(size - (target_bytes if shard < num_shards else 0), 0)
            for shard, size in old_sizes.items()
        )
        assert moved_bytes == pytest.approx(surplus_bytes, abs=80)
        assert len(old_files - {row.file for row in corpus.manifest.collect()}) <= 3
        old_rows = {row.doc_id: row for row in rows}


def test_preserves_edge_case_rows_and_conflicting_columns_with_uneven_capacities(
    spark, tmp_path
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(7, "repeated")] * 20]
    with_conflicting_columns(make_documents(spark, rows)).coalesce(1).write.parquet(
        str(tmp_path / "corpus")
    )
    corpus = ShardedCorpus.of_folder(spark, str(tmp_path / "corpus"), 1)
    actual = (
        reshard(corpus, [5, 0, 3, 100, 1_000_000], str(tmp_path / "new"))
        .read()
        .collect()
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert {row.file for row in actual} == {"extra"} and 1 not in {
        row.shard for row in actual
    }
    assert_contiguous_slots(actual)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.resharded_documents(spark, str(tmp_path)).collect() == []


def test_resharded_documents_query_preserves_rows_and_balances_shards(spark, test_data):
    documents = pq.read_table(test_data / "sf0.01" / "documents.parquet").to_pylist()
    rows = queries.resharded_documents(spark, str(test_data / "sf0.01")).collect()
    texts = {row["doc_id"]: row["text"].encode() for row in documents}
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_contiguous_slots(rows)
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 16 and shard_sizes.max() <= 1.001 * shard_sizes.min()

"""Tests for near-duplicate clustering against a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.llm import near_duplicates, queries
from farelake.llm.near_duplicates import LshConfig
from farelake.llm.salting import with_totals
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents,
    prose,
)


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        intersection = len(shingles[a] & shingles[b])
        union = len(shingles[a]) + len(shingles[b]) - intersection
        if (
            intersection
            and 100 * intersection >= 75 * union
            and component[a] != component[b]
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id], doc_id == component[doc_id])
        for doc_id, _ in rows
    )


def make_edge_case_corpus() -> list[tuple]:
    """Build a corpus of edge-case texts and near-duplicate patterns.

    Includes a pair exactly at the Jaccard threshold, a transitive chain, a large cluster of
    template variants, and documents that share a passage.
    """
    rng = random.Random(0)
    chain = prose(rng, 400)
    template = prose(rng, 120)
    passage = prose(rng, 70)
    threshold_words = [f"w{index}" for index in range(104)]
    word_lists = [
        threshold_words,
        threshold_words[:79],
        threshold_words[26:],
        *(chain[start : start + 100] for start in range(0, 300, 10)),
    ]
    for _ in range(150):
        variant = list(template)
        for _ in range(rng.randint(0, 6)):
            position = rng.randrange(len(variant))
            variant[position : position + 1] = prose(rng, rng.randint(0, 2))
        word_lists.append(variant)
    word_lists += [passage + prose(rng, rng.randint(4, 40)) for _ in range(80)]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\x0bwords",
        "é▁é 文字 🙂 x",
        "word " * 5,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


def test_components_match_brute_force(spark):
    rows = make_edge_case_corpus()
    rows += rows[:3]
    actual = near_duplicates.components(
        with_conflicting_columns(make_documents(spark, [*rows, (None, "two words")]))
    ).collect()
    assert sorted(
        row for row in actual if row.doc_id is not None
    ) == brute_force_clusters(rows)
    assert [row for row in actual if row.doc_id is None] == [(None, 1, None, True)]


def test_near_duplicate_components_query_matches_brute_force(spark, test_data):
    data_dir = test_data / "sf0.001"
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]
    assert sorted(
        queries.near_duplicate_components(spark, str(data_dir)).collect()
    ) == brute_force_clusters(rows)


def test_deduplication_keeps_distinct_texts_with_same_id(spark):
    rows = [
        (1, "one text"),
        (1, "quite another"),
        (1, "one text"),
        (1, None),
        (2, "quite another"),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (1, None),
        (1, "one text"),
        (1, "quite another"),
    ]


def test_empty_input_returns_no_components(spark):
    assert near_duplicates.components(make_documents(spark, [])).collect() == []


def test_lsh_miss_probability_is_negligible_at_threshold():
    assert (
        LshConfig().miss_probability(0.75) < 5e-5
        and LshConfig().miss_probability(0.05) > 0.999
    )
    with pytest.raises(ValueError, match="not a usable banding"):
        LshConfig(collections=1)


def test_with_totals_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2990, 0, id) AS key")
    joined_df = with_totals(
        skewed_df, "key", {"n": F.count("*")}, dealt_by="id", having="n > 1"
    )
    partition_counts = values(
        joined_df.selectExpr("n", "spark_partition_id() AS task")
        .groupBy("n", "task")
        .count(),
        "n",
        "count",
    )
    assert sum(count for _, count in partition_counts) == 2990
    assert all(n == 2990 and count < 1000 for n, count in partition_counts)

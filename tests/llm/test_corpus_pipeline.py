"""Tests that each stage's output propagates to the next. The insult and credential are synthetic test data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelake.operators.frames import literal_frame
from farelake.sources.scratch import snapshot
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents,
    prose,
)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    labels_df = literal_frame(spark, [(20, 1), (21, 0)], "doc_id BIGINT, toxic INT")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_filter_redact_and_pack_while_preserving_clean_documents(
    spark, data_dir
):
    base_text = " ".join(prose(random.Random(0), 200))
    injected_rows = [
        (20, f"{base_text} you idiot"),
        (21, base_text),
        (21, base_text),
        (22, f"{base_text} again"),
        (23, "password=madeup123 ok"),
    ]
    raw_df = make_documents(
        spark, [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), *injected_rows]
    )
    docs_df = input_df = with_conflicting_columns(
        raw_df.withColumn("n_chars", F.length("text").cast("long"))
    )
    unchanged_ids = [None, *range(len(EDGE_CASE_TEXTS))]

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), retained_ids in zip(
        filters, [[21, 21, 22, 23], [21, 23], [21, 23]], strict=True
    ):
        docs_df = snapshot(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes and values(docs_df, "doc_id") == [
            *unchanged_ids,
            *retained_ids,
        ]

    texts = [text for _, text in values(docs_df, "doc_id", "text")]
    assert texts == ["no id", *EDGE_CASE_TEXTS, base_text, "password=<redacted> ok"]
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    assert values(pack(spark, docs_df, data_dir).filter("start = 0"), "doc_id") == [
        *unchanged_ids,
        21,
        23,
    ]


def test_pipeline_handles_empty_corpus(spark, data_dir):
    empty_df = make_documents(spark, []).withColumn("n_chars", F.lit(0).cast("long"))
    empty_df.write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []

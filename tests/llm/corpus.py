"""Helpers for building small synthetic corpora and edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.frames import literal_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "  two  words ",
    "nul\x00byte",
    "É▁é 文字 🙂 x",
    "word " * 60_000,
    "x" * 30_000,
]

# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "doc size group salt bucket id vector length shard slot file row own score predicted toxic spans"
    " start end text_hash part stretch segments status ids offset window rank kept"
).split()


def prose(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(
            rng.choices(
                ["ba", "ke", "li", "mo", "nu", "pra", "sti", "é"], k=rng.randint(1, 4)
            )
        )
        for _ in range(num_words)
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return literal_frame(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names collide with those the operators use."""
    extra_columns = (
        F.lit("extra").alias(name)
        for name in (*_CONFLICTING_COLUMNS, "a.b")
        if name not in df.columns
    )
    return df.select("*", *extra_columns)

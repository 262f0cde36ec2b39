"""Build training sequences from raw documents: filter toxicity, deduplicate, redact secrets, pack.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The data directory contains the
``documents`` and ``labels`` tables. Every stage takes the session, the previous stage's output and
that directory. Null and empty texts pass through all stages, extra columns pass through all but
the last, and an empty input produces an empty result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from farelake.llm import credentials, near_duplicates, queries, toxicity
from farelake.session import create_session
from farelake.sources import datasets
from farelake.sources.scratch import SnapshotSeries


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on the labelled documents and drop the documents it flags."""
    queries.use_small_batches(spark)
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, queries.training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    queries.use_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute ``n_chars`` for the redacted texts."""
    return credentials.redact(docs, length_col="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each chunk's token ids and position."""
    queries.use_small_batches(spark)
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    snapshots = SnapshotSeries()
    docs = datasets.read(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs = snapshots.store(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(create_session(), arguments.data_dir).write.parquet(arguments.output_dir)

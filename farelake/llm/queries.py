"""Queries that run the operators with production parameters on the corpus tables in a data directory.

Each query returns a compact, comparable summary of its operator's full output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import (
    credentials,
    extraction,
    impact,
    near_duplicates,
    packing,
    resharding,
    toxicity,
    unigram,
    vantage,
)
from farelake.llm.tokens import tokenizer_file
from farelake.sources import datasets
from farelake.sources.scratch import create_work_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
PIECE_VOCABULARY = "piece_bpe_32k.model"
OLD_SHARDS, NEW_SHARDS = 12, 16

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    return vantage.nearest_neighbours(*_read_embeddings_and_queries(spark, data_dir))


def top_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 integer inner products for each embedding whose id is divisible by 100."""
    return impact.top_inner_products(*_read_embeddings_and_queries(spark, data_dir))


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table from 12 shards to 16 of equal byte size and return each document's location.

    Rewritten files go to the shared scratch directory, and rows are read back from the new shards.
    """
    source = resharding.ShardedCorpus.of_folder(
        spark, f"{data_dir}/documents.parquet", OLD_SHARDS
    )
    work_dir = create_work_folder(spark)
    resharded = resharding.reshard(source, NEW_SHARDS, str(work_dir))
    work_dir.remove_on_exit()
    return resharded.read().select(
        "doc_id",
        resharding.row_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and whether its text round-trips."""
    model = unigram.UnigramModel.load(tokenizer_file(PIECE_VOCABULARY))
    encoded = unigram.encode_and_verify(
        _read_texts(spark, data_dir, "documents"), model
    )
    return encoded.withColumn(
        "n_tokens", F.coalesce(F.array_size("ids"), F.lit(0)).cast("long")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and return it with its character count."""
    pages = extraction.extract(_read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingles, Jaccard threshold 0.75) and flag the documents to keep."""
    return near_duplicates.components(_read_texts(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets detected in each document.

    Returns counts and a digest of the high-confidence spans, plus all spans as ``kind:start:end``.
    A high-confidence span covers the full match, so for an assignment it includes the variable name.
    """

    def to_reported_span(span: Column) -> Column:
        return span.withField(
            "start", F.when(span["weak"], span["start"]).otherwise(span["match_start"])
        )

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(spans, to_reported_span))
        return F.array_join(
            F.transform(
                sorted_spans,
                lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.annotate(datasets.read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(pattern.name)
            for pattern in credentials.CREDENTIAL_PATTERNS
            if not pattern.weak
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: ~span["weak"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    documents = _read_texts(spark, data_dir, "documents")
    scored = toxicity.score(
        documents, toxicity.fit(documents, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return pack_documents(_read_texts(spark, data_dir, "documents")).drop("ids")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding those held out for evaluation."""
    return datasets.read(spark, data_dir, "labels").filter(~_is_held_out())


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 4096 tokens, returning pieces with token ids and checksums."""
    pieces = packing.pack(
        documents, tokenizer_file(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return pieces.select(
        *pieces.columns[:3], F.crc32("ids").alias("ids_crc32"), *pieces.columns[3:]
    )


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit from 64 MB to 4 MB, unless it is explicitly configured.

    Each Python task holds several copies of its batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def _read_texts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    use_small_batches(spark)
    return datasets.read(spark, data_dir, table)


def _read_embeddings_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    embeddings = datasets.read(spark, data_dir, "embeddings")
    return embeddings, embeddings.filter("vec_id % 100 = 0")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0

"""Tests that packing preserves the reference tokenizer's ids, fills sequences and balances step groups."""

from __future__ import annotations

import itertools
import random
import string
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from farelake.llm import packing, queries
from farelake.llm.packing import PackingConfig
from farelake.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents,
    prose,
)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file(queries.PACKING_VOCABULARY)


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def runs(pieces, key_col: str, offset_col: str) -> dict[int, list]:
    """Group pieces by document or sequence in offset order, asserting that each group is contiguous."""
    grouped = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        group = grouped[piece[key_col]]
        assert piece[offset_col] == (
            group[-1][offset_col] + group[-1].length if group else 0
        )
        group.append(piece)
    return grouped


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    rng = random.Random(0)
    fragments = [
        *"aBÉßİΣ'.7文🙂\u0301 \n\t\x1c\x85\xa0\u2003",
        "J\u030c",
        "'s",
        ",!",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    encoder = Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    assert encoder.by_word == by_word
    for batch in (texts[:1000], texts[1000:], ["", " "]):
        assert encoder.encode(pa.array(batch)).to_pylist() == reference_token_ids(
            tokenizer_file(name), batch
        )


@pytest.fixture
def library_texts(monkeypatch) -> list[str]:
    """Capture every text passed to ``Tokenizer.encode_batch_fast`` during the test."""
    texts = []
    original_encode = Tokenizer.encode_batch_fast

    def capture_batch(tokenizer: Tokenizer, batch: list[str], **kwargs):
        texts.extend(batch)
        return original_encode(tokenizer, batch, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", capture_batch)
    return texts


def test_word_is_not_reencoded_for_each_suffix(vocabulary, library_texts):
    suffixes = [
        *string.punctuation,
        *string.digits,
        "'s",
        "'LL",
        "-like",
        "<\u0338",
        "<|endoftext|>",
    ]
    texts = [
        " ".join(word + suffix for suffix in suffixes)
        for word in prose(random.Random(2), 200)
    ]
    encoder = Encoder(Path(vocabulary).read_text(encoding="utf-8"))
    library_texts.clear()
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        vocabulary, texts
    )
    assert len(library_texts) <= len(suffixes) + 1


def test_rare_words_do_not_evict_common_words_from_cache(vocabulary, library_texts):
    common_texts = ["The café isn't (always) открыто"]
    rare_texts = [" ".join(map("".join, itertools.product("abcdefghijkl", repeat=5)))]
    encoder = Encoder(Path(vocabulary).read_text(encoding="utf-8"))
    for texts in (common_texts, rare_texts, rare_texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            vocabulary, texts
        )
    library_texts.clear()
    assert encoder.encode(pa.array(common_texts)).to_pylist() == reference_token_ids(
        vocabulary, common_texts
    )
    assert library_texts == []


def test_added_token_is_not_split_on_punctuation(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    text = "see end_of_turn here"
    tokenizer.add_special_tokens(["end_of_turn"])
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert Encoder(tokenizer.to_str()).encode(pa.array([text])).to_pylist() == [
        expected
    ]


def test_assigns_documents_to_length_tiers_and_balances_step_groups():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1, 5000).astype(int).clip(1).tolist()
    )
    steps = list(packing.pack_step_groups(lengths, PackingConfig()))
    windows = [(window, sequence) for window, step in steps for sequence in step]
    assert (
        sum(
            sum(piece.length for piece in sequence) != window
            for window, sequence in windows
        )
        <= 1
    )
    assert all(
        window == 1024 or sequence[0].length > window // 2
        for window, sequence in windows
    )

    min_pieces = sum(-(-length // 4096) for length in lengths)
    assert sum(len(sequence) for _, sequence in windows) <= 1.15 * min_pieces
    costs = [
        [sum(piece.length**2 for piece in sequence) for sequence in step]
        for _, step in steps
    ]
    assert sum(max(step) * len(step) for step in costs) <= 1.02 * sum(map(sum, costs))


def test_edge_case_tokens_are_packed_exactly_once_regardless_of_partitioning(
    spark, vocabulary
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(prose(rng, rng.choice([5, 5, 40, 300]))) for _ in range(200)),
    ]
    doc_ids = [None, *range(1, len(texts))]
    docs_df = with_conflicting_columns(make_documents(spark, zip(doc_ids, texts)))
    config = PackingConfig((64, 100, 512), pool_rows=100, pool_tokens=1000)
    packed_df = packing.pack(docs_df, vocabulary, 2, config)
    pieces = packed_df.collect()

    by_document = runs(pieces, "doc_id", "start")
    for doc_id, expected in zip(doc_ids, reference_token_ids(vocabulary, texts)):
        token_bytes = b"".join(piece.ids for piece in by_document[doc_id])
        assert np.frombuffer(token_bytes, "<u4").tolist() == [*expected, 2]
    assert (
        packing.pack(docs_df.repartition(5), vocabulary, 2, config).collect() == pieces
    )

    by_sequence = runs(pieces, "sequence_id", "offset")
    for sequence in packing.build_sequences(packed_df).collect():
        token_bytes = b"".join(piece.ids for piece in by_sequence[sequence.sequence_id])
        assert sequence.ids == token_bytes.ljust(4 * sequence.window, b"\0")


def test_pack_keeps_duplicate_rows_and_handles_empty_input(spark, vocabulary):
    assert (
        packing.pack(make_documents(spark, [(1, "a"), (1, "a")]), vocabulary, 2).count()
        == 2
    )
    assert packing.pack(make_documents(spark, []), vocabulary, 2).collect() == []


def test_rows_with_same_id_are_distributed_across_pools(spark, vocabulary):
    docs_df = make_documents(spark, [(7, f"text {index}") for index in range(400)])
    pieces = packing.pack(
        docs_df, vocabulary, 2, PackingConfig(pool_rows=100)
    ).collect()
    docs_per_pool = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.start == 0
    )
    assert docs_per_pool.total() == 400 and max(docs_per_pool.values()) < 150


def test_packed_pieces_query_matches_reference_and_fills_sequences(
    spark, test_data, vocabulary
):
    documents = pq.read_table(test_data / "sf0.001" / "documents.parquet").to_pydict()
    pieces = queries.packed_pieces(spark, str(test_data / "sf0.001")).collect()
    by_document = runs(pieces, "doc_id", "start")
    for doc_id, token_ids in zip(
        documents["doc_id"], reference_token_ids(vocabulary, documents["text"])
    ):
        tokens = np.array([*token_ids, 2], "<u4")
        assert sum(piece.length for piece in by_document[doc_id]) == len(tokens)
        for piece in by_document[doc_id]:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(tokens[piece.start :][: piece.length]),
                len(tokens),
            )
    sequence_lengths = [
        sum(piece.length for piece in sequence)
        for sequence in runs(pieces, "sequence_id", "offset").values()
    ]
    assert (
        max(sequence_lengths) == 4096
        and sum(length not in (1024, 2048, 4096) for length in sequence_lengths) <= 1
    )

"""Test unigram encoding against a reference Viterbi, decoding against SentencePiece, and round trips."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from farelake.llm import queries, unigram
from farelake.llm.double_array import DoubleArrayTrie
from farelake.llm.tokens import tokenizer_file
from farelake.llm.unigram import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents,
    prose,
)

BYTE_TOKENS = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.load(tokenizer_file(queries.PIECE_VOCABULARY))


def reference_viterbi(text: str, pieces: list[str], scores: list[float]) -> list[int]:
    piece_to_id = {
        piece.replace("▁", " "): piece_id
        for piece_id, piece in enumerate(pieces)
        if piece_id >= 256
    }
    text = text and f" {text}"
    best = [(0.0, [])] + [(-math.inf, [])] * len(text)
    for start, char in enumerate(text):
        candidates = [
            (len(piece), scores[piece_id], [piece_id])
            for piece, piece_id in piece_to_id.items()
            if text.startswith(piece, start)
        ]
        if char not in piece_to_id:
            candidates.append((1, min(scores[256:]) - 10, list(char.encode())))
        for length, score, ids in candidates:
            if best[start][0] + score > best[start + length][0]:
                best[start + length] = best[start][0] + score, best[start][1] + ids
    return best[-1][1]


def test_trie_finds_all_key_occurrences():
    rng = random.Random(0)
    keys = {
        bytes(rng.choices([0, 1, 97, 255], k=rng.randint(1, 5))): key_id
        for key_id in range(300)
    }
    data = bytes(rng.choices([0, 1, 97, 200, 255], k=400))
    actual = DoubleArrayTrie.build(keys).occurrences(
        np.frombuffer(data, np.uint8), np.arange(400), np.full(400, 400)
    )
    expected = {
        (start, start + len(key), key_id)
        for key, key_id in keys.items()
        for start in range(400)
        if data.startswith(key, start)
    }
    assert set(zip(*(column.tolist() for column in actual))) == expected


@pytest.mark.parametrize("across_words", [[], ["a▁b", "b▁"]])
def test_segmentation_matches_reference_viterbi_including_ties(across_words):
    rng = random.Random(1)
    multi_char_pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abé文", k=rng.randint(2, 4)))
        for _ in range(120)
    }
    pieces = [
        *BYTE_TOKENS,
        "▁",
        "▁▁",
        "a",
        "b",
        "é",
        *sorted(multi_char_pieces),
        *across_words,
    ]
    scores = [-float(rng.randint(1, 6)) for _ in pieces]
    texts = [
        "".join(rng.choices("aaabbé文  \n▁", k=rng.randrange(40))) for _ in range(300)
    ]

    small_model = UnigramModel.of_pieces(pieces, scores)
    ids = small_model.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference_viterbi(text, pieces, scores) for text in texts
    ]
    assert small_model.decode(ids).to_pylist() == texts


def test_encoding_is_sentencepiece_compatible_and_uses_no_more_tokens(model):
    processor = SentencePieceProcessor(
        model_file=tokenizer_file(queries.PIECE_VOCABULARY)
    )
    texts = [
        " ".join(prose(random.Random(seed), 50)) + "\n\tThe  end, 𝔘 1984."
        for seed in range(20)
    ]
    ids = model.encode(pa.array(texts)).to_pylist()
    reference_ids = processor.encode(texts)
    assert (
        processor.decode(ids)
        == model.decode(pa.array(reference_ids)).to_pylist()
        == texts
    )
    assert sum(map(len, ids)) <= sum(map(len, reference_ids))


def test_edge_case_texts_round_trip_through_spark(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, "<s> <0x41>"), (3, "a")]
        )
    )
    actual = unigram.decode(unigram.encode(docs_df, model), model).collect()
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2 and all(
        row.decoded == row.text for row in actual
    )
    assert {row.text: row.ids for row in actual if not row.text} == {None: None, "": []}
    assert all(
        row.restores for row in unigram.encode_and_verify(docs_df, model).collect()
    )
    assert unigram.encode(make_documents(spark, []), model).collect() == []


def test_decode_handles_special_and_invalid_ids(model):
    (word_ids,) = model.encode(pa.array(["the"])).to_pylist()
    ids = pa.array(
        [[1, *word_ids, 2], [0, None, -5, 10**6], [int(model.byte_ids[0xFF])], [2]]
    )
    assert model.decode(ids).to_pylist() == ["the", " ⁇ " * 4, "�", ""]


def test_production_query_round_trips_every_document(spark, test_data):
    rows = queries.encoded_documents(spark, str(test_data / "sf0.001")).collect()
    assert len(rows) == 200 and all(
        row.restores and row.n_tokens == len(row.ids) > 0 for row in rows
    )

"""SentencePiece unigram tokenization (Kudo, 2018): encoding and decoding.

Text is segmented into the pieces with the highest total log score, using the Viterbi algorithm over
all matches from a double-array trie. Out-of-vocabulary characters fall back to byte pieces. Spaces
are represented by the marker U+2581, and one extra marker is prepended as a dummy prefix.

Text is not normalised, and a literal marker in the input is encoded as bytes, so the round trip is
lossless. All operators work row by row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farelake.llm.batches import (
    Words,
    from_raw_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_raw_bytes,
    slice_by_size,
    text_slices,
)
from farelake.llm.double_array import DoubleArrayTrie

SPACE_MARKER = "▁"
# As in SentencePiece, an out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10
_UNKNOWN_TEXT = " ⁇ "
# Large text slices deduplicate more words, while small lattices fit in the CPU cache.
_SLICE_BYTES, _LATTICE_BYTES = 2**22, 2**16


@dataclass(frozen=True)
class UnigramModel:
    """A unigram tokenizer: the piece ``trie``, log ``scores``, 256 byte-piece ids and each id's bytes."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    spellings: pa.Array
    has_marker: np.ndarray
    within_words: bool

    @classmethod
    def of_pieces(
        cls,
        pieces: Sequence[str],
        scores: Sequence[float],
        control_ids: Sequence[int] = (),
    ) -> UnigramModel:
        """Build a model from pieces ordered by id, which must include ``<0x00>`` to ``<0xFF>``.

        Encoding never emits ``<unk>`` or ``control_ids``. Control ids decode to an empty string.
        """
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in control_ids
        }
        byte_ids = [vocab.pop(f"<0x{byte:02X}>", -1) for byte in range(256)]
        if min(byte_ids) < 0 or SPACE_MARKER not in vocab:
            raise ValueError(
                "the vocabulary needs all 256 byte pieces and the whitespace marker"
            )
        unknown_ids = [vocab.pop("<unk>", len(pieces)), len(pieces)]
        bytes_to_id = {
            piece.replace(SPACE_MARKER, " ").encode(): piece_id
            for piece, piece_id in vocab.items()
        }

        id_to_bytes = {piece_id: key for key, piece_id in bytes_to_id.items()}
        has_marker = np.array(
            [
                id_to_bytes.get(piece_id, b"").startswith(b" ")
                for piece_id in range(len(pieces) + 1)
            ]
        )
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        id_to_bytes |= dict.fromkeys(unknown_ids, _UNKNOWN_TEXT.encode())
        piece_bytes = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(pieces) + 1)],
            pa.large_binary(),
        )

        # Penalise each character once, on its start byte. Continuation bytes score zero.
        log_scores = np.array(scores, np.float32).astype(np.float64)
        penalty = log_scores[list(bytes_to_id.values())].min() - _UNKNOWN_PENALTY
        log_scores[byte_ids] = np.where(_is_utf8_start_byte(np.arange(256)), penalty, 0)
        within_words = not any(b" " in key.lstrip(b" ") for key in bytes_to_id)
        return cls(
            DoubleArrayTrie.build(bytes_to_id),
            log_scores,
            np.array(byte_ids, np.int32),
            piece_bytes,
            has_marker,
            within_words,
        )

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Load a model from a SentencePiece file with byte fallback.

        BPE files store integer merge ranks instead of log scores. These ranks are converted to log
        probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = list(range(processor.get_piece_size()))
        scores = np.array(processor.get_score(ids))
        if (scores == np.rint(scores)).all():
            ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
            scores = -np.log(ranks * (1 / ranks).sum())
        control_ids = [
            i for i in ids if processor.is_control(i) or processor.is_unused(i)
        ]
        return cls.of_pieces(processor.id_to_piece(ids), scores, control_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, preserving nulls. Each distinct word is tokenized once per slice."""
        filled_texts = texts.fill_null("")
        chunks = []
        for rows in text_slices(filled_texts, _SLICE_BYTES):
            words = self._words(filled_texts[rows])
            paths = [
                self._best_paths(words.distinct[batch])
                for batch in text_slices(words.distinct, _LATTICE_BYTES)
            ]
            chunks.append(words.expand(_concat_arrays(paths, pa.list_(pa.int32()))))
        ids = _concat_arrays(chunks, pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, preserving nulls."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        chunks = [
            self._spell(ids[rows].flatten(), sizes_to_offsets(sizes[rows]))
            for rows in slice_by_size(sizes, _LATTICE_BYTES)
        ]
        texts = _concat_arrays(chunks, pa.string())
        return pc.if_else(ids.is_valid(), texts, None) if ids.null_count else texts

    def _words(self, texts: pa.Array) -> Words:
        """Prefix non-empty texts with a space and split before runs of spaces, unless pieces span words."""
        offsets, data = to_raw_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + sizes_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.within_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return Words.of(
            np.searchsorted(word_offsets, offsets), from_raw_bytes(word_offsets, data)
        )

    def _lattice(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every matching piece, with byte fallback for unknown characters."""
        char_starts = np.flatnonzero(_is_utf8_start_byte(data)).astype(np.int32)
        word_ends = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))[
            char_starts
        ]
        starts, ends, piece_ids = self.trie.occurrences(data, char_starts, word_ends)

        oov_lengths = np.zeros(len(data), np.int32)
        oov_lengths[char_starts] = np.diff(char_starts, append=len(data))
        oov_lengths[starts[ends - starts == oov_lengths[starts]]] = 0
        oov_offsets = concat_ranges(
            np.flatnonzero(oov_lengths), oov_lengths[oov_lengths > 0]
        ).astype(np.int32)
        return (
            np.append(starts, oov_offsets),
            np.append(ends, oov_offsets + 1),
            np.append(piece_ids, self.byte_ids[data[oov_offsets]]),
        )

    def _best_paths(self, words: pa.Array) -> pa.ListArray:
        """Run vectorised Viterbi on all words, byte by byte within segments that no piece crosses."""
        offsets, data = to_raw_bytes(words)
        starts, ends, piece_ids = self._lattice(offsets, data)
        opened, closed = (
            np.bincount(positions, minlength=len(data) + 1)
            for positions in (starts + 1, ends)
        )
        span_counts = np.cumsum(opened - closed)
        boundaries = np.flatnonzero(span_counts == 0)
        depths = np.arange(len(data)) - np.repeat(boundaries[:-1], np.diff(boundaries))
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[starts]
        order = np.argsort(depths, kind="stable")
        starts, ends, piece_ids = starts[order], ends[order], piece_ids[order]

        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        for lo, hi in pairwise(sizes_to_offsets(np.bincount(depths)).tolist()):
            path_scores = self.scores[piece_ids[lo:hi]] + (
                best_scores[starts[lo:hi]] if lo else 0
            )
            improved = np.flatnonzero(path_scores > best_scores[ends[lo:hi]])
            improved_ends = ends[lo + improved]
            best_scores[improved_ends], backpointers[improved_ends] = (
                path_scores[improved],
                lo + improved,
            )

        on_path, positions = np.zeros(len(data) + 1, bool), boundaries[1:]
        while len(positions):
            on_path[positions] = True
            positions = starts[backpointers[positions]]
            positions = positions[span_counts[positions] > 0]
        return to_list_array(
            np.cumsum(on_path)[offsets], piece_ids[backpointers[on_path]]
        )

    def _spell(self, ids: pa.Array, offsets: np.ndarray) -> pa.Array:
        unknown_id = len(self.spellings) - 1
        piece_ids = ids.fill_null(unknown_id).to_numpy()
        piece_ids = np.where(
            (piece_ids < 0) | (piece_ids > unknown_id), unknown_id, piece_ids
        )
        piece_offsets, data = to_raw_bytes(self.spellings.take(piece_ids))

        # Strip the encoder's dummy prefix: the marker on each text's first non-empty piece.
        starts = piece_offsets[offsets]
        has_prefix = np.diff(starts) > 0
        first_pieces = (
            np.searchsorted(piece_offsets, starts[:-1][has_prefix], "right") - 1
        )
        has_prefix[has_prefix] = self.has_marker[piece_ids[first_pieces]]
        raw = from_raw_bytes(
            starts - sizes_to_offsets(has_prefix),
            np.delete(data, starts[:-1][has_prefix]),
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
        )


def encode(
    documents: DataFrame, model: UnigramModel, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace an ``ids`` column with the token ids of each row's full text.

    Null text yields null and empty text yields an empty array. Invalid UTF-8 is treated as U+FFFD.
    Ties between segmentations go to the longer last piece, so duplicate rows encode identically.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return model.encode(texts)

    return documents.withColumn("ids", encode_udf(F.make_valid_utf8(text_col)))


def decode(df: DataFrame, model: UnigramModel, *, ids_col: str = "ids") -> DataFrame:
    """Add or replace a ``decoded`` column with the text of each row's token ids.

    A null array yields null and an empty array yields an empty string. Control ids are skipped, null
    or out-of-vocabulary ids decode to " ⁇ ", and invalid UTF-8 bytes decode to U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn("decoded", decode_udf(ids_col))


def encode_and_verify(
    documents: DataFrame,
    model: UnigramModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` from :func:`encode`, and round-trip check result ``restores``.

    Encoding and decoding run slice by slice in the same task, which avoids transferring decoded text.
    """

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"].fill_null(""), _SLICE_BYTES):
                texts = batch["text"][rows]
                ids = model.encode(texts)
                is_lossless = pc.equal(
                    model.decode(ids), texts.cast(pa.string())
                ).fill_null(True)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "ids": ids,
                        "restores": is_lossless,
                    }
                )

    texts = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.make_valid_utf8(text_col).alias("text"),
    )
    return texts.mapInArrow(
        round_trip_batches, "doc_id long, ids array<int>, restores boolean"
    )


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _concat_arrays(arrays: list[pa.Array], data_type: pa.DataType) -> pa.Array:
    return pa.concat_arrays([pa.array([], data_type), *arrays])

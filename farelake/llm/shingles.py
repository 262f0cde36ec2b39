"""Word shingle sets and their MinHash signatures.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set contains
the 64-bit hashes of its distinct n-grams of ``shingle_size`` words. A shorter text produces one
shingle, and a text with no words produces the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from farelake.llm.batches import (
    Words,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    releasing_memory,
    text_slices,
)

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def shingle_sets(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Compute the sorted ``shingles`` array for each (``doc``, ``text``) row."""

    @releasing_memory
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, offsets, hashes in _sets(batches, shingle_size):
            yield pa.record_batch(
                {
                    "doc": doc_ids,
                    "shingles": to_list_array(offsets, hashes.view(np.int64)),
                }
            )

    return texts_df.mapInArrow(compute_shingles, "doc long, shingles array<long>")


def minhash_signatures(
    texts_df: DataFrame, shingle_size: int, num_half_bands: int, half_band_size: int
) -> DataFrame:
    """Compute the shingle set's ``size``, ``fingerprint`` and ``halves`` for each (``doc``, ``text``) row.

    The 128-bit fingerprint is identical for equal sets. Each element of ``halves`` is the hash of a
    half-band of ``half_band_size`` MinHash values, and two half-bands form an LSH bucket key.
    """

    @releasing_memory
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, offsets, hashes in _sets(batches, shingle_size):
            keys = _half_band_keys(offsets, hashes, num_half_bands, half_band_size)
            digests = [
                xxhash.xxh3_128_digest(doc_hashes)
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc": doc_ids,
                    "size": np.diff(offsets),
                    "fingerprint": pa.array(digests, pa.binary()),
                    "halves": to_list_array(
                        np.arange(len(doc_ids) + 1) * num_half_bands,
                        keys.view(np.int64).ravel(),
                    ),
                }
            )

    return texts_df.mapInArrow(
        compute_signatures,
        "doc long, size long, fingerprint binary, halves array<long>",
    )


def _sets(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words = Words.between_spaces(pc.ascii_lower(batch["text"][row_slice]))
            yield batch["doc"][row_slice], *_deduplicate_hashes(
                *_shingle_hashes(words, shingle_size)
            )


def _shingle_hashes(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad short texts to the shingle size so that each produces exactly one shingle.
    word_counts = np.diff(words.offsets)
    starts = sizes_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[words.codes]
    ngram_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(shingle_size):
        ngram_hashes *= _GOLDEN
        ngram_hashes += padded[position : position + len(ngram_hashes)]

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    return sizes_to_offsets(shingle_counts), _mix_hash(
        ngram_hashes[concat_ranges(starts[:-1], shingle_counts)]
    )


def _deduplicate_hashes(
    offsets: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return sizes_to_offsets(is_first[:-1])[offsets], hashes[is_first[:-1]]


def _half_band_keys(
    offsets: np.ndarray, hashes: np.ndarray, num_half_bands: int, half_band_size: int
) -> np.ndarray:
    nonempty_docs = np.flatnonzero(np.diff(offsets))
    permutations = _mix_hash(
        np.arange(1, num_half_bands * half_band_size + 1, dtype=np.uint64) * _GOLDEN
    ) | np.uint64(1)
    keys = np.zeros((len(offsets) - 1, num_half_bands), np.uint64)
    for half_band, multipliers in enumerate(
        permutations.reshape(num_half_bands, half_band_size)
    ):
        key = np.full(len(nonempty_docs), half_band, np.uint64)
        for multiplier in multipliers:
            key = _mix_hash(
                key * _GOLDEN
                + np.minimum.reduceat(hashes * multiplier, offsets[nonempty_docs])
            )
        keys[nonempty_docs, half_band] = key
    return keys


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))

"""Arrow helpers for processing text in tasks: size-bounded slices and dictionary-encoded words."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A task processes about this much text at a time, which bounds the size of its temporary arrays.
SLICE_BYTES = 2**20


def sanitize_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a task to release unused memory to the OS when it finishes.

    Spark reuses Python workers, whose allocators would otherwise retain the peak memory of earlier stages.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        # malloc_trim is only needed, and only available, on glibc.
        with suppress(OSError, AttributeError):
            ctypes.CDLL("libc.so.6").malloc_trim(0)

    return wrapper


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices whose total size exceeds ``target_size`` by at most one row."""
    if len(sizes):
        split_points = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice an array of non-null texts by byte length using :func:`slice_by_size`."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive range sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and byte buffer of an array of non-null texts."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_raw_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Rebuild a binary array from :func:`to_raw_bytes` output without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    Most words repeat, so processing each distinct word is much cheaper than processing every occurrence.
    """

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, offsets: np.ndarray, words: pa.Array) -> Words:
        encoded = words.dictionary_encode()
        return cls(offsets, encoded.indices.to_numpy(), encoded.dictionary)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, dropping empty tokens."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if is_nonempty.all():
            return cls.of(offsets, words)
        return cls.of(sizes_to_offsets(is_nonempty)[offsets], words.filter(is_nonempty))

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def expand(self, values_by_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text in word order."""
        gathered = values_by_word.take(self.codes)
        return to_list_array(gathered.offsets.to_numpy()[self.offsets], gathered.values)

"""Hierarchical multi-length packing of documents into training sequences (Yao et al., 2025).

Documents are hash-partitioned into pools by id and text, which distributes sources, reused ids and
duplicate texts evenly. Each pool is tokenized and packed by a single task:

1. Assign each document to the smallest context size (tier) that fits it. Split longer documents into
   full windows of the largest tier, and assign the remainder like any other document.
2. Pack the tiers from largest to smallest, longest document first.
3. Fill the remaining space in a window from the shorter tiers, using whole documents if one or two fit
   exactly. Otherwise split a short document to supply the last few tokens, so only the last window of
   a pool needs padding.
4. Sort each tier's sequences by attention cost (the sum of squared piece lengths) and batch adjacent
   sequences into step groups, to balance the load across devices in each training step.
"""

from __future__ import annotations

import itertools
import math
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import (
    releasing_memory,
    slice_by_size,
    sanitize_text,
    text_slices,
)
from farelake.llm.tokens import Encoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " window long, step_id long, ids binary"
)
# Larger batches have a lower proportion of distinct words to encode.
_ENCODE_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class PackingConfig:
    """Context window sizes, number of sequences per step group, and pool size limits.

    A pool has about ``pool_rows`` documents and is flushed early once it buffers ``pool_tokens`` tokens.
    """

    windows: tuple[int, ...] = (1024, 2048, 4096)
    step_size: int = 8
    pool_rows: int = 8192
    pool_tokens: int = 2**24

    def __post_init__(self) -> None:
        if (
            min(*self.windows, self.step_size, self.pool_rows, self.pool_tokens) < 1
            or not self.windows
        ):
            raise ValueError(f"sizes must be positive: {self}")


class Piece(NamedTuple):
    """A span of ``length`` tokens beginning at ``start`` in the pool's document at index ``row``."""

    row: int
    start: int
    length: int


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    Each document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A piece
    stores ``length`` of them, beginning at ``start``, as little-endian 32-bit ``ids``. It is located at
    ``offset`` in sequence ``sequence_id``, which has context size ``window`` and step group ``step_id``.

    Every token belongs to exactly one piece, regardless of document length. A null or empty text
    encodes to just ``eos_id``. Rows with duplicate or null ids are packed normally, other columns are
    ignored, and empty input produces no pieces. The result is independent of input order and
    partitioning, even when lengths tie, so task retries produce the same pieces.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    n_pools = max(math.ceil(texts.count() / config.pool_rows), 1)
    pool_expr = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools)).cast("int")
    n_partitions = min(
        n_pools, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = texts.withColumn("pool", pool_expr).repartitionById(
        n_partitions, "pool"
    )

    @releasing_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, so disable the tokenizer's own thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json)
        for pool_id, group in itertools.groupby(
            _split_batches_by_pool(batches), lambda batch: batch["pool"][0].as_py()
        ):
            yield from _pack_pool(
                _tokenize_pool(group, encoder, eos_id, config.pool_tokens),
                pool_id << 32,
                config,
            )

    return partitioned.sortWithinPartitions("pool", "doc_id", "text").mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def build_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Aggregate :func:`pack` output by sequence, with ``ids`` padded to the window and piece ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.call_function(
        "rpad",
        concatenated_ids,
        (4 * F.col("window")).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    grouped = pieces.groupBy("sequence_id", "window", "step_id").agg(sorted_pieces)
    return grouped.select(
        "sequence_id",
        "window",
        "step_id",
        F.col("parts.length").alias("lengths"),
        padded_ids.alias("ids"),
    )


def pack_step_groups(
    lengths: list[int], config: PackingConfig
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Pack documents of the given lengths, and yield each step group's window and sequences."""
    windows = sorted(set(config.windows), reverse=True)
    pending = _PendingPieces(windows[0])
    packed = defaultdict(list)
    for row, length in enumerate(lengths):
        remainder = length % windows[0]
        packed[windows[0]] += (
            [Piece(row, start, windows[0])]
            for start in range(0, length - remainder, windows[0])
        )
        if remainder:
            pending.put(Piece(row, length - remainder, remainder))

    for window, shorter_window in zip(windows, [*windows[1:], 0], strict=True):
        while (longest := pending.longest(window)) > shorter_window:
            packed[window].append(
                [pending.take(longest), *pending.fill(window - longest)]
            )
        by_cost = sorted(
            packed[window],
            key=lambda sequence: sum(piece.length**2 for piece in sequence),
        )
        for step_start in range(0, len(by_cost), config.step_size):
            yield window, by_cost[step_start : step_start + config.step_size]


class _PendingPieces:
    """Pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self, max_length: int) -> None:
        self._pieces: defaultdict[int, list[Piece]] = defaultdict(list)
        self._in_stock = bytearray(max_length + 1)

    def put(self, piece: Piece) -> None:
        self._pieces[piece.length].append(piece)
        self._in_stock[piece.length] = True

    def take(self, length: int) -> Piece:
        self._in_stock[length] = len(self._pieces[length]) > 1
        return self._pieces[length].pop()

    def longest(self, limit: int) -> int:
        """Return the largest pending piece length up to ``limit``, or 0 if there is none."""
        return max(self._in_stock.rfind(True, 0, limit + 1), 0)

    def fill(self, capacity: int) -> Iterator[Piece]:
        """Remove and yield pieces totalling ``capacity`` tokens, or fewer if the pending pieces run out."""
        while capacity and (length := self._best_fit(capacity)):
            yield self.take(length)
            capacity -= length
        if capacity and (shortest := self._in_stock.find(True)) > 0:
            row, start, length = self.take(shortest)
            self.put(Piece(row, start + capacity, length - capacity))
            yield Piece(row, start, capacity)

    def _best_fit(self, capacity: int) -> int:
        if self._in_stock[capacity]:
            return capacity
        available = np.frombuffer(self._in_stock, bool, capacity + 1)
        complementary_lengths = np.flatnonzero(available & available[::-1])
        return (
            int(complementary_lengths[-1])
            if len(complementary_lengths) > 1
            else self.longest(capacity)
        )


def _split_batches_by_pool(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["pool"].to_numpy(), prepend=-1)).tolist()
        yield from (
            batch[start:end] for start, end in itertools.pairwise([*starts, len(batch)])
        )


def _tokenize_pool(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int, pool_tokens: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Yield a pool's document ids and tokens in chunks of up to roughly ``pool_tokens`` tokens."""
    doc_ids, tokens, n_tokens = [], [], 0
    for batch in batches:
        encoded = _encode_documents(batch["text"], encoder, eos_id)
        for row_slice in text_slices(batch["text"]):
            slice_tokens = list(
                itertools.islice(encoded, row_slice.stop - row_slice.start)
            )
            tokens += slice_tokens
            doc_ids += batch["doc_id"][row_slice].to_pylist()
            n_tokens += sum(map(len, slice_tokens))
            if n_tokens >= pool_tokens:
                yield pa.array(doc_ids, pa.int64()), tokens
                doc_ids, tokens, n_tokens = [], [], 0
    if tokens:
        yield pa.array(doc_ids, pa.int64()), tokens


def _encode_documents(
    texts: pa.Array, encoder: Encoder, eos_id: int
) -> Iterator[np.ndarray]:
    for row_slice in text_slices(texts, _ENCODE_BATCH_BYTES):
        encoded = encoder.encode(texts[row_slice])
        end_offsets = encoded.offsets.to_numpy()[1:]
        ids = np.insert(encoded.values.to_numpy(), end_offsets, eos_id)
        ids = ids.astype(np.min_scalar_type(ids.max()))
        yield from np.split(
            ids, (end_offsets + np.arange(1, len(end_offsets) + 1))[:-1]
        )


def _pack_pool(
    chunks: Iterator[tuple[pa.Array, list[np.ndarray]]],
    first_id: int,
    config: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    """Pack one pool into batches of pieces, with sequence and step ids starting at ``first_id``."""
    sequence_ids = itertools.count(first_id)
    step_ids = itertools.count(first_id)
    for doc_ids, tokens in chunks:
        placements = []
        for window, step_group in pack_step_groups(
            [len(ids) for ids in tokens], config
        ):
            step_id = next(step_ids)
            for sequence in step_group:
                sequence_id, offset = next(sequence_ids), 0
                for piece in sequence:
                    placements.append(
                        (
                            *piece,
                            len(tokens[piece.row]),
                            sequence_id,
                            offset,
                            window,
                            step_id,
                        )
                    )
                    offset += piece.length
        yield from _build_piece_batches(np.array(placements), doc_ids, tokens)


def _build_piece_batches(
    placements: np.ndarray, doc_ids: pa.Array, tokens: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    column_names = [column.split()[0] for column in _PIECE_SCHEMA.split(",")]
    for chunk in slice_by_size(4 * placements[:, 2]):
        pieces = (
            tokens[row][start : start + length]
            for row, start, length in placements[chunk, :3].tolist()
        )
        ids = [piece.astype("<u4").tobytes() for piece in pieces]
        doc_indices, *metadata = placements[chunk].T
        yield pa.record_batch(
            [doc_ids.take(doc_indices), *metadata, pa.array(ids, pa.binary())],
            column_names,
        )

"""Reshard a Parquet corpus to new shard sizes with minimal data movement.

A manifest maps each shard to a list of files. Given the source shard sizes and target capacities,
a minimum-cost flow determines how many bytes to transfer from each source shard to each target.
Each transfer is one byte range of the source shard. Files fully contained in a range only need a
manifest update. Files that span a range boundary are rewritten, at most one per transfer
regardless of corpus size. No text is shuffled, and no existing file is modified or deleted.

A row's size is the UTF-8 byte length of its text (0 for null) plus one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.llm.flow import min_cost_flow
from farelake.operators.frames import literal_frame, union_by_name
from farelake.operators.joins import broadcast_if_small
from farelake.sources.scratch import snapshot, temporary_snapshot
from farelake.sources.storage import literal_path

# When a file is split, its rows are assigned to target shards in chunks of this size.
_CHUNK_ROWS = 1024
_CHUNK_EXPR = f"row div {_CHUNK_ROWS} AS stretch"


@dataclass(frozen=True)
class ShardedCorpus:
    """Parquet files under ``folders``, assigned to shards by ``manifest``.

    The manifest has one row (``file``, ``rows``, ``bytes``, ``shard``) per active file.
    Save it alongside the folders to reopen the corpus in a later job.
    """

    folders: tuple[str, ...]
    schema: StructType
    manifest: DataFrame
    text_col: str = "text"

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, num_shards: int, text_col: str = "text"
    ) -> ShardedCorpus:
        """Load a plain Parquet table, assigning files to ``num_shards`` shards by file name hash."""
        df = spark.read.parquet(folder)
        shard = F.pmod(F.hash(F.substring_index("file", "/", -1)), F.lit(num_shards))
        manifest = snapshot(_file_sizes(df, text_col).withColumn("shard", shard))
        return cls((folder,), df.schema, manifest, text_col)

    def shard_bytes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return dict(
            sorted(self.manifest.groupBy("shard").agg(F.sum("bytes")).collect())
        )

    def read(self) -> DataFrame:
        """Read all rows, adding or replacing ``shard`` and ``slot`` (a gapless 0-based index per shard)."""
        files_df = self.manifest.select(
            "file", "shard", _preceding_sum("rows", "shard", "file").alias("first_slot")
        )
        rows_df = union_by_name(
            _with_position(self.read_files([folder])) for folder in self.folders
        )
        data_cols = (
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        )
        return rows_df.join(broadcast_if_small(files_df), "file").select(
            *(F.col("own")[name].alias(name) for name in data_cols),
            "shard",
            F.expr("first_slot + row AS slot"),
        )

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read files or folders with the corpus schema, whether or not they are in the manifest."""
        reader = self.manifest.sparkSession.read.schema(self.schema)
        return reader.parquet(*paths, recursiveFileLookup=True)


def reshard(
    corpus: ShardedCorpus,
    capacities: int | Sequence[int],
    output_dir: str,
    cost: Callable[[int, int], int] = lambda source, target: source != target,
) -> ShardedCorpus:
    """Reshard the corpus to ``capacities``: either sizes in bytes or a number of equal-sized shards.

    ``cost`` returns the per-byte cost of a move from a source shard to a target shard. Rewritten
    files go to ``output_dir``, which must not exist yet. Rows are never split, so a transfer may
    differ from its planned size by one row, usually a small one. Every row is preserved exactly
    once with all its columns, including null, duplicate and very long rows. Duplicate texts may
    land in different shards, so a large duplicate group cannot overfill a shard. An empty corpus
    stays empty.
    """
    spark = corpus.manifest.sparkSession
    shard_sizes = corpus.shard_bytes()
    if isinstance(capacities, int):
        capacities = [
            (sum(shard_sizes.values()) + shard) // capacities
            for shard in range(capacities)
        ]
    transfers = plan_transfers(shard_sizes, capacities, cost)
    transfers_df = literal_frame(
        spark, transfers, "shard int, first long, end long, target int"
    )

    files_df = corpus.manifest.withColumn(
        "offset", _preceding_sum("bytes", "shard", "file")
    )
    overlaps_df = files_df.join(F.broadcast(transfers_df), "shard").filter(
        "first < offset + bytes AND offset < end"
    )
    is_contained = F.expr("first <= offset AND offset + bytes <= end")
    reused_df = overlaps_df.filter(is_contained).selectExpr(
        "file", "rows", "bytes", "target AS shard"
    )
    split_df = overlaps_df.filter(~is_contained)
    splits = split_df.selectExpr(
        "file", "first - offset", "end - offset", "target"
    ).collect()
    if not splits:
        return replace(corpus, manifest=snapshot(reused_df))

    _rewrite_files(corpus, splits, output_dir)
    shard = F.regexp_extract("file", r"=(\d+)/[^/]+$", 1).cast("int")
    rewritten_df = _file_sizes(
        corpus.read_files([output_dir]), corpus.text_col
    ).withColumn("shard", shard)
    return replace(
        corpus,
        folders=(*corpus.folders, output_dir),
        manifest=snapshot(reused_df.union(rewritten_df)),
    )


def plan_transfers(
    shard_sizes: dict[int, int],
    capacities: Sequence[int],
    cost: Callable[[int, int], int],
) -> list[tuple[int, int, int, int]]:
    """Return the minimum-cost transfers (source, start byte, end byte, target) that fit the capacities."""
    costs = np.array(
        [
            [cost(source, target) for target in range(len(capacities))]
            for source in shard_sizes
        ],
        np.int64,
    )
    flow = min_cost_flow(
        list(shard_sizes.values()),
        capacities,
        costs.reshape(len(shard_sizes), len(capacities)),
    )
    return [
        (source, int(ends[target] - amounts[target]), int(ends[target]), int(target))
        for source, amounts, ends in zip(
            shard_sizes, flow, flow.cumsum(axis=1), strict=True
        )
        for target in np.flatnonzero(amounts)
    ]


def row_size(text: str | Column) -> Column:
    """Return a row's size: the byte length of its text (0 for null) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _rewrite_files(
    corpus: ShardedCorpus, splits: Sequence[Row], output_dir: str
) -> None:
    """Rewrite files according to ``splits`` (file, start byte, end byte, target), partitioned by target."""
    df = corpus.read_files(
        sorted({literal_path(unquote(split.file)) for split in splits})
    )
    partition_col = "shard"
    while partition_col in map(str.lower, df.columns):
        partition_col += "_"
    target_expr = (
        f"targets[int(row % {_CHUNK_ROWS}) % size(targets)] AS {partition_col}"
    )
    with temporary_snapshot(
        _assign_chunk_targets(df, corpus.text_col, splits)
    ) as targets_df:
        rows_df = _with_position(df).selectExpr("*", _CHUNK_EXPR)
        assigned_df = rows_df.join(
            broadcast_if_small(targets_df), ["file", "stretch"]
        ).selectExpr("own", target_expr)
        assigned_df.select("own.*", partition_col).write.partitionBy(
            partition_col
        ).parquet(output_dir)


def _assign_chunk_targets(
    df: DataFrame, text_col: str, splits: Sequence[Row]
) -> DataFrame:
    """Assign ``targets`` to each chunk: a single shard, or one per row if the chunk spans a split boundary."""

    def assign_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = zip(batch["sizes"], batch["rooms"].to_pylist(), strict=True)
            targets = [
                _assign_rows_greedily(sizes.values.to_numpy(), capacities)
                for sizes, capacities in chunks
            ]
            yield batch.select(["file", "stretch"]).append_column(
                "targets", pa.array(targets)
            )

    splits_df = literal_frame(
        df.sparkSession, splits, "file string, first long, end long, target int"
    )
    file_splits_df = splits_df.groupBy("file").agg(
        F.expr("sort_array(collect_list((first, end, target))) AS shares")
    )
    capacity_expr = "struct(s.target AS target, least(s.end, offset + bytes) - greatest(s.first, offset) AS room)"
    return (
        df.select(*_position_columns(df), row_size(text_col).alias("bytes"))
        .groupBy("file", F.expr(_CHUNK_EXPR))
        .agg(
            F.sum("bytes").alias("bytes"),
            F.expr("sort_array(collect_list((row, bytes))).bytes AS sizes"),
        )
        .withColumn("offset", _preceding_sum("bytes", "file", "stretch"))
        .join(F.broadcast(file_splits_df), "file")
        .selectExpr(
            "file",
            "stretch",
            "sizes",
            f"filter(transform(shares, s -> {capacity_expr}), s -> s.room > 0) AS rooms",
        )
        .mapInArrow(assign_targets, "file string, stretch long, targets array<long>")
    )


def _assign_rows_greedily(
    row_sizes: np.ndarray, capacities: list[dict[str, int]]
) -> list[int]:
    """Assign each row to the target with the most remaining capacity.

    Rows are assigned largest first so that smaller rows can even out any imbalance.
    """
    remaining = {capacity["target"]: capacity["room"] for capacity in capacities}
    if len(remaining) == 1:
        return list(remaining)
    targets = [0] * len(row_sizes)
    for row in np.argsort(-row_sizes, kind="stable"):
        targets[row] = max(remaining, key=remaining.get)
        remaining[targets[row]] -= row_sizes[row]
    return targets


def _position_columns(df: DataFrame) -> tuple[Column, Column]:
    metadata = df.metadataColumn("_metadata")
    return metadata["file_path"].alias("file"), metadata["row_index"].alias("row")


def _with_position(df: DataFrame) -> DataFrame:
    """Add the ``file`` path and ``row`` index, nesting input columns in ``own`` to avoid name collisions."""
    return df.select(F.struct("*").alias("own"), *_position_columns(df))


def _file_sizes(df: DataFrame, text_col: str) -> DataFrame:
    row_sizes_df = df.select(
        _position_columns(df)[0], row_size(text_col).alias("bytes")
    )
    return row_sizes_df.groupBy("file").agg(
        F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )


def _preceding_sum(value_col: str, partition_col: str, order_col: str) -> Column:
    """Return the running sum of ``value_col`` within a window partition, excluding the current row."""
    return F.sum(value_col).over(
        Window.partitionBy(partition_col).orderBy(order_col)
    ) - F.col(value_col)

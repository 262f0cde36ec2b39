"""Catalog tables with crash-recoverable writes.

Plain Parquet has no transactions: Spark truncates a table before computing the new rows, and commits
a write file by file. Changes to an existing table are therefore written to a staging directory
first, then recorded in the table's ledger (a write-ahead log) and renamed into place. The next job
that opens the table completes any pending commit. The ledger also stores the schema, so the table
can be re-registered in a session whose catalog does not contain it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farelake.functions.quoting import quoted, text_literal
from farelake.operators.frames import empty_frame
from farelake.period import Month, in_months
from farelake.schemas import with_comments
from farelake.session import unsorted_writes
from farelake.sources.storage import Ledger, StoragePath, WorkFolder

_STAGING_DIR = "_staged"

# Partition values: year, month and, if the table has subpartitions, an optional subpartition number.
Partition = Sequence[int]


class StreamBatch(NamedTuple):
    """Identifies a micro-batch of a streaming query so that replays can be detected."""

    query_id: str
    number: int


@dataclass(frozen=True)
class _TableState:
    """An entry in a table's ledger."""

    schema: dict
    month_columns: Sequence[str]
    last_batches: dict[str, int] = field(default_factory=dict)
    staged: str | None = None
    replaced: Sequence[Partition] = ()
    emptied: Sequence[Partition] = ()

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class Table:
    """A Parquet table in the catalog, either unpartitioned or partitioned by year and month.

    An optional third partition column splits months into subpartitions that can be overwritten
    individually. The table is external if ``location`` is given and managed otherwise. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        name: str,
        *,
        location: str | None = None,
        database_location: str | None = None,
        month_columns: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.name = f"{database}.{name}"
        self._declared_months = tuple(month_columns)
        self._database = database
        self._location = location
        self._database_location = database_location
        self._registered = False

    @cached_property
    def folder(self) -> StoragePath:
        """The table's storage location."""
        if self._location:
            return StoragePath(self.spark, self._location).absolute()
        self._create_database()
        database_uri = self.spark.catalog.getDatabase(self._database).locationUri
        return StoragePath(self.spark, database_uri) / self.name.split(".")[1]

    @cached_property
    def month_columns(self) -> tuple[str, ...]:
        """The partition columns of the stored table, or the declared ones if it does not exist yet."""
        state = self._last_state()
        return tuple(state.month_columns) if state else self._declared_months

    def exists(self) -> bool:
        """Return whether the table has a ledger entry. Data files alone may be from a partial write."""
        return self._last_state() is not None

    def read(self) -> DataFrame:
        """Read the table, preserving the column order it was written with.

        Any pending commit is completed first. If another process may be writing to the table,
        use :meth:`register` and read it by name instead.
        """
        state = self._open()
        if state is None:
            raise LookupError(
                f"table {self.name} has not been published at {self.folder}"
            )
        return self.spark.table(self.name).selectExpr(*map(quoted, state.columns.names))

    def register(self) -> bool:
        """Register the table without modifying files. Return False if it is missing or mid-commit."""
        state = self._last_state()
        if state is None or state.staged:
            return False
        self._register(state.columns)
        return True

    def months(self) -> list[Month]:
        """List the month partitions from directory names, without reading any data."""
        return sorted(
            Month(int(year_dir.partition("=")[2]), int(month_dir.partition("=")[2]))
            for year_dir in self.folder.data_names()
            for month_dir in (self.folder / year_dir).data_names()
        )

    def month_bytes(self, month: Month) -> int:
        """Return the size of a month partition in bytes."""
        return (self.folder / self._subfolder(month)).size()

    def file_sizes(self) -> DataFrame:
        """Return the row count (``qtd``), file count (``files``) and size (``bytes``) per partition."""
        per_file = self.read().groupBy(
            *self.month_columns, "_metadata.file_name", "_metadata.file_size"
        )
        return (
            per_file.count()
            .groupBy(*self.month_columns)
            .agg(
                F.sum("count").alias("qtd"),
                F.count("*").alias("files"),
                F.sum("file_size").alias("bytes"),
            )
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema, keeping the old version until the new one is written."""
        state = _TableState(with_comments(df.schema).jsonValue(), self.month_columns)
        if not self.exists():
            self._overwrite(df.to(state.columns))
            self._ledger.record(asdict(state))
            return
        staging_dir = self._stage(df)
        self._replacement.record(asdict(replace(state, staged=staging_dir.name)))
        self._open()
        staging_dir.remove()

    def append(self, df: DataFrame, batch: StreamBatch | None = None) -> None:
        """Append ``df`` as an all-or-nothing write, skipping it if ``batch`` is already committed.

        Columns are matched by name. New columns are added to the schema and read as null for
        existing rows, which are not rewritten.
        """
        state = self._open() or self._create(df.schema)
        self._change(state, df, [], batch)

    def replace_months(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        batch: StreamBatch | None = None,
    ) -> None:
        """Overwrite ``partitions`` with the matching rows of ``df``, which may read from this table.

        Other partitions are left untouched, and partitions that end up empty are dropped.
        Replaying a committed ``batch`` is a no-op.
        """
        partitions = sorted(set(partitions))
        state = self._open() or self._create(df.schema)
        if partitions:
            self._change(
                state,
                df.filter(in_months(self.month_columns, partitions)),
                partitions,
                batch,
            )

    @cached_property
    def _ledger(self) -> Ledger:
        return Ledger(self.folder / "_ledger")

    @cached_property
    def _replacement(self) -> Ledger:
        """The ledger for a pending full overwrite, kept outside the table directory as Spark clears it."""
        return Ledger(self.folder.parent / _STAGING_DIR / self.name.split(".")[1])

    def _last_state(self) -> _TableState | None:
        entry = self._replacement.latest() or self._ledger.latest()
        return None if entry is None else _TableState(**entry)

    def _open(self) -> _TableState | None:
        """Reconcile the catalog and data files with the ledger, and return the latest state."""
        state = self._last_state()
        if state is None:
            return None
        if state.staged and self._replacement.latest():
            self._overwrite(empty_frame(self.spark, state.columns))
            self._ledger.record(asdict(state))
            self._replacement.record(None)
        if not self._registered:
            self._register(state.columns)
        return self._finish(state) if state.staged else state

    def _create(self, schema: StructType) -> _TableState:
        if self.folder.data_names():
            raise FileExistsError(
                f"{self.folder} holds files that are no finished table"
            )
        state = _TableState(with_comments(schema).jsonValue(), self.month_columns)
        self._ledger.record(asdict(state))
        self._register(state.columns)
        return state

    def _overwrite(self, df: DataFrame) -> None:
        self._create_database()
        writer = df.write.format("parquet").option("partitionOverwriteMode", "static")
        if self._location or self._left_by_another_catalog():
            writer = writer.option("path", str(self.folder))
        with unsorted_writes(df.sparkSession):
            writer.saveAsTable(
                self.name, mode="overwrite", partitionBy=self.month_columns or None
            )
        if df.sparkSession is not self.spark:
            # Streaming queries write through a cloned session, which has its own file listing cache.
            self.spark.catalog.refreshTable(self.name)
        self._registered = True

    def _left_by_another_catalog(self) -> bool:
        """Return whether the table directory exists but is not managed by this catalog."""
        catalog = self.spark.catalog
        is_managed = (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType == "MANAGED"
        )
        return self.folder.exists() and not is_managed

    def _change(
        self,
        state: _TableState,
        df: DataFrame,
        partitions: Sequence[Partition],
        batch: StreamBatch | None,
    ) -> None:
        if batch is not None:
            if batch.number <= state.last_batches.get(batch.query_id, -1):
                return
            state = replace(
                state, last_batches={**state.last_batches, batch.query_id: batch.number}
            )
        schema = _merge_schemas(state.columns, df.schema)
        staging_dir = self._stage(df)
        partitions = sorted(
            {
                leaf
                for partition in partitions
                for leaf in self._parts(partition, staging_dir)
            }
        )
        emptied = [
            partition
            for partition in partitions
            if not (staging_dir / self._subfolder(partition)).exists()
        ]
        pending_state = replace(
            state,
            schema=schema.jsonValue(),
            staged=staging_dir.name,
            replaced=partitions,
            emptied=emptied,
        )
        self._ledger.record(asdict(pending_state))
        self._finish(pending_state)
        staging_dir.remove()

    def _stage(self, df: DataFrame) -> WorkFolder:
        staging_dir = WorkFolder(self.folder.parent / _STAGING_DIR)
        with unsorted_writes(df.sparkSession):
            df.write.parquet(str(staging_dir), partitionBy=self.month_columns or None)
        return staging_dir

    def _finish(self, state: _TableState) -> _TableState:
        """Complete a pending commit. Every step is idempotent, so it is safe to retry after a crash."""
        staging_dir = self.folder.parent / _STAGING_DIR / state.staged
        self._add_columns(state.columns)
        for partition in state.emptied:
            self._drop_month(partition, state.columns)
        for partition in state.replaced:
            if (staging_dir / self._subfolder(partition)).exists():
                self._empty_month(partition, state.columns)
                (staging_dir / self._subfolder(partition)).rename(
                    self.folder / self._subfolder(partition)
                )
        staging_dir.move_data_into(self.folder)
        self._refresh()
        state = replace(state, staged=None, replaced=(), emptied=())
        self._ledger.record(asdict(state))
        return state

    def _parts(self, partition: Partition, staging_dir: StoragePath) -> list[Partition]:
        """Expand a partition into its existing or staged leaf partitions."""
        if len(partition) == len(self.month_columns):
            return [partition]
        folders = (
            root / self._subfolder(partition) for root in (self.folder, staging_dir)
        )
        return [
            (*partition, int(name.partition("=")[2]))
            for folder in folders
            for name in folder.data_names()
        ]

    def _subfolder(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.month_columns, partition, strict=False)
        )

    def _partition(self, partition: Partition) -> str:
        return f"PARTITION ({self._subfolder(partition).replace('/', ', ')})"

    def _empty_month(self, partition: Partition, schema: StructType) -> None:
        """Truncate a partition with an empty overwrite, which makes Spark delete its directory."""
        if not (self.folder / self._subfolder(partition)).exists():
            return
        nulls = ", ".join(
            "NULL" for name in schema.names if name not in self.month_columns
        )
        partition_spec = self._partition(partition)
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_spec}")
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {partition_spec} SELECT {nulls} WHERE false"
        )

    def _drop_month(self, partition: Partition, schema: StructType) -> None:
        self._empty_month(partition, schema)
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {self._partition(partition)}"
        )

    def _add_columns(self, schema: StructType) -> None:
        existing_names = {name.lower() for name in self.spark.table(self.name).columns}
        new_columns = [
            column for column in schema if column.name.lower() not in existing_names
        ]
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_columns_to_ddl(new_columns)})"
            )

    def _refresh(self) -> None:
        if self.month_columns:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _create_database(self) -> None:
        location = self._database_location
        location_clause = f" LOCATION {text_literal(location)}" if location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database}{location_clause}"
        )

    def _register(self, schema: StructType) -> None:
        """Create the catalog entry if it is missing; otherwise validate its location and refresh it."""
        if self.spark.catalog.tableExists(self.name):
            self._check_location()
            self.spark.catalog.refreshTable(self.name)
        else:
            self._create_database()
            statement = (
                f"CREATE TABLE {self.name} ({_columns_to_ddl(schema)}) USING parquet"
            )
            if self.month_columns:
                statement += f" PARTITIONED BY ({', '.join(self.month_columns)})"
            self.spark.sql(f"{statement} LOCATION {text_literal(str(self.folder))}")
            self._refresh()
        self._registered = True

    def _check_location(self) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        location = (
            details.filter(F.col("col_name") == "Location").collect()[-1].data_type
        )
        if str(StoragePath(self.spark, location).absolute()) != str(self.folder):
            raise ValueError(
                f"the catalog has {self.name} at {location}, not at {self.folder}"
            )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Add new incoming columns to the existing schema. Raise ``TypeError`` if a column changes type."""
    existing_types = {column.name.lower(): column.dataType for column in existing}
    for column in incoming:
        expected_type = existing_types.get(column.name.lower(), column.dataType)
        if column.dataType != expected_type:
            raise TypeError(
                f"column {column.name} is stored as {expected_type.simpleString()} "
                f"but arrives as {column.dataType.simpleString()}"
            )
    new_columns = [
        column for column in incoming if column.name.lower() not in existing_types
    ]
    return with_comments(StructType([*existing, *new_columns]))


def _columns_to_ddl(columns: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(column.name)} {column.dataType.simpleString()}"
        + (
            f" COMMENT {text_literal(column.metadata['comment'])}"
            if column.metadata
            else ""
        )
        for column in columns
    )

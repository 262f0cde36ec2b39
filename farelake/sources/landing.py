"""The landing zone: raw delivered Parquet files in ``year=YYYY/month=MM`` partitions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.concurrency import run_concurrently
from farelake.functions.quoting import text_literal
from farelake.operators.frames import literal_frame
from farelake.period import Month, in_months
from farelake.schemas import DELIVERY_COLUMNS, DELIVERY_MONTH
from farelake.session import setting, unsorted_writes
from farelake.sources.datasets import read_file_stream
from farelake.sources.file_tasks import FILES_SCHEMA, inspect_files, list_files
from farelake.sources.storage import StoragePath, WorkFolder, literal_path

# Schema of the manifest of files to fetch.
MANIFEST_SCHEMA = "url STRING, file_year INT, file_month INT"

_COMPLETE_MARKER = "_COMPLETE"
_INCOMING = "_incoming"
_SUPERSEDED = "_superseded"
# By default Spark writes timezone-aware timestamps as legacy INT96, which other readers treat as naive.
PARQUET_TIMESTAMP_CONF = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
# The partition path and name of a row's source file. Spark returns the path URL-encoded.
_RELATIVE_PATH_EXPR = (
    "substring_index(url_decode(replace(_metadata.file_path, '+', '%2B')), '/', -3)"
)


class LandingZone:
    """Source files partitioned by month. Schemas may differ, even within one partition."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, location)

    def folder(self, month: Month) -> StoragePath:
        return self.root / f"year={month.year}" / f"month={month.month:02d}"

    def path_of(self, file_name: Column) -> Column:
        """Build the landing path for ``file_name`` from the row's ``file_year`` and ``file_month``."""
        return F.format_string(
            "%s/year=%d/month=%02d/%s",
            F.lit(str(self.root)),
            *DELIVERY_MONTH,
            file_name,
        )

    def is_complete(self, month: Month) -> bool:
        """Check for the month's completion marker. The folder may exist after a partial write."""
        return (self.folder(month) / _COMPLETE_MARKER).exists()

    def mark_complete(self, month: Month) -> None:
        (self.folder(month) / _COMPLETE_MARKER).write_text("")

    def write(
        self, delivery_df: DataFrame, months: Collection[Month], *, overwrite: bool
    ) -> None:
        """Overwrite or append to the ``months`` partitions with a delivery's rows, keeping its schema."""
        if not months:
            return
        partition_columns = {
            "year": F.col("file_year"),
            "month": F.format_string("%02d", "file_month"),
        }
        with unsorted_writes(delivery_df.sparkSession):
            (
                delivery_df.filter(in_months(DELIVERY_MONTH, months))
                .withColumns(partition_columns)
                .drop(*DELIVERY_COLUMNS)
                .write.option("partitionOverwriteMode", "dynamic")
                .parquet(
                    str(self.root),
                    "overwrite" if overwrite else "append",
                    list(partition_columns),
                )
            )

    def supersede(self, delivery_df: DataFrame, months: Collection[Month]) -> None:
        """Replace the ``months`` partitions with a delivery. Previous files are archived, not deleted.

        The new version is fully staged before any partition changes, and the next reader completes
        an interrupted swap.
        """
        self._present(months)
        staging_zone = LandingZone(self.spark, str(WorkFolder(self.root / _SUPERSEDED)))
        with setting(self.spark, *PARQUET_TIMESTAMP_CONF):
            staging_zone.write(delivery_df, months, overwrite=False)
        for month in months:
            staging_zone.mark_complete(month)
            staging_zone.folder(month).rename(self.root / _INCOMING / str(month))
        self._present(months)

    def files(self, months: Iterable[Month], *, read_pages: bool = False) -> DataFrame:
        """List and inspect the files for ``months`` on the executors, adding ``layout`` and ``status``.

        Validation uses the Parquet footer. With ``read_pages``, the data pages must also be readable.
        """
        partitions = [
            (str(self.folder(month)), *month) for month in self._present(months)
        ]
        files_df = literal_frame(
            self.spark, partitions, "folder STRING, file_year INT, file_month INT"
        ).mapInArrow(list_files, "file_path STRING, file_year INT, file_month INT")
        repartitioned_df = files_df.repartition(
            self.spark.sparkContext.defaultParallelism, "file_path"
        )
        return repartitioned_df.mapInArrow(
            partial(inspect_files, read_pages=read_pages), FILES_SCHEMA
        )

    def read(self, months: Iterable[Month]) -> list[DataFrame]:
        """Read the files for ``months`` into one DataFrame per schema; see :meth:`read_files`."""
        folders = [str(self.folder(month)) for month in self._present(months)]
        if not folders:
            return []
        files_df = self._reader().load(folders, format="binaryFile")
        files_df = files_df.selectExpr(
            "path AS file_path", "int(year) AS file_year", "int(month) AS file_month"
        )
        return self.read_files(files_df.mapInArrow(inspect_files, FILES_SCHEMA))

    def read_files(
        self, files_df: DataFrame, predicate: str = "true"
    ) -> list[DataFrame]:
        """Read the files matching ``predicate`` into one DataFrame per schema.

        ``files_df`` must be the full :meth:`files` listing for its months.

        Spark cannot read files with different column types in one scan, and ``mergeSchema`` would
        hide a file that lacks a required column. Each partition is scanned with its most common
        schema, and only the outlier files are listed individually. Every row gets its source file's
        path and month.
        """
        files_df = files_df.withColumn(
            "layout", F.when(F.expr(predicate), F.col("layout"))
        )
        aggregations = F.count("*").alias("files"), F.min("file_path")
        groups = (
            files_df.groupBy(*DELIVERY_MONTH, "layout").agg(*aggregations).collect()
        )
        groups.sort(key=lambda group: (group.files, group.layout or ""))
        dominant_layouts = {
            Month(year, month): layout for year, month, layout, *_ in groups if layout
        }
        sample_paths = {
            layout: sample_path for *_, layout, _, sample_path in groups if layout
        }

        paths = defaultdict(list)
        excluded_paths = defaultdict(list)
        is_outlier = F.lit(False)
        for month, layout in dominant_layouts.items():
            paths[layout].append(str(self.folder(month)))
            is_outlier |= in_months(
                DELIVERY_MONTH, [month]
            ) & ~files_df.layout.eqNullSafe(layout)
        if len(groups) > len(dominant_layouts):
            outliers_df = files_df.filter(is_outlier).select(
                "file_path", *DELIVERY_MONTH, "layout"
            )
            for path, year, month, layout in outliers_df.collect():
                excluded_paths[dominant_layouts[Month(year, month)]].append(
                    "/".join(path.split("/")[-3:])
                )
                paths[layout].append(path)
        scans = (
            partial(
                self._scan, sample_paths[layout], paths[layout], excluded_paths[layout]
            )
            for layout in sorted(sample_paths)
        )
        return run_concurrently(self.spark, *scans)

    def stream(
        self, file_schema: StructType, glob_pattern: str = "*.parquet"
    ) -> DataFrame:
        """Stream existing and new files matching ``glob_pattern`` with one schema, adding lineage columns."""
        schema = (
            StructType([*file_schema]).add("year", "integer").add("month", "integer")
        )
        options = {"basePath": str(self.root), "pathGlobFilter": glob_pattern}
        return _with_origin(
            read_file_stream(
                self.spark, f"{self.root}/year=*/month=*", schema, **options
            )
        )

    def rows(self, months: Iterable[Month]) -> DataFrame:
        """Read only the partition year and month of each row, which works for any file schema."""
        folders = [str(self.folder(month)) for month in self._present(months)]
        if not folders:
            return literal_frame(self.spark, [], "file_year INT, file_month INT")
        return (
            self._reader()
            .schema("year INT, month INT")
            .parquet(*folders)
            .toDF(*DELIVERY_MONTH)
        )

    def _present(self, months: Iterable[Month]) -> list[Month]:
        """Complete any pending partition swaps for ``months``, then return the months that have files."""
        available_months = []
        pending_months = (self.root / _INCOMING).data_names()
        for month in months:
            folder = self.folder(month)
            if str(month) in pending_months:
                if folder.exists():
                    folder.rename(WorkFolder(self.root / _SUPERSEDED / str(month)))
                (self.root / _INCOMING / str(month)).rename(folder)
            if folder.last_name("*.parquet"):
                available_months.append(month)
        return available_months

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            basePath=str(self.root), pathGlobFilter="*.parquet"
        )

    def _scan(
        self, sample_path: str, paths: Sequence[str], excluded_paths: Sequence[str]
    ) -> DataFrame:
        """Read ``paths`` with the schema of ``sample_path``, without opening ``excluded_paths``."""
        reader = self._reader()
        if excluded_paths:
            reader = reader.schema(
                self.spark.read.parquet(literal_path(sample_path)).schema
            )
        df = reader.parquet(*map(literal_path, paths))
        if excluded_paths:
            df = df.filter(
                f"{_RELATIVE_PATH_EXPR} NOT IN ({', '.join(map(text_literal, excluded_paths))})"
            )
        return _with_origin(df)


def _with_origin(df: DataFrame) -> DataFrame:
    column_mapping = dict(zip(("year", "month"), DELIVERY_MONTH, strict=True))
    return df.withColumn("file_path", F.col("_metadata.file_path")).withColumnsRenamed(
        column_mapping
    )

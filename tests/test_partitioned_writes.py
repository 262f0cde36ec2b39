"""Tests that partitioned writes send rows directly to their output files without sorting first."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from farelake import queries
from farelake.session import setting


@pytest.fixture
def sorts(spark, monkeypatch) -> Iterator[list[bool]]:
    """Record, at each partitionBy call, whether the session would plan a sort before a partitioned write."""
    sort_flags = []
    original_partition_by = DataFrameWriter.partitionBy

    def record_sort(writer: DataFrameWriter, *columns) -> DataFrameWriter:
        plan = writer._spark.sql(
            "EXPLAIN INSERT INTO probe SELECT id, id % 2 FROM range(4)"
        ).first()[0]
        assert "WriteFiles" in plan
        sort_flags.append("Sort [" in plan)
        return original_partition_by(writer, *columns)

    spark.sql(
        "CREATE TABLE probe (id BIGINT, part BIGINT) USING parquet PARTITIONED BY (part)"
    )
    monkeypatch.setattr(DataFrameWriter, "partitionBy", record_sort)
    yield sort_flags
    spark.sql("DROP TABLE probe")


def test_setting_is_restored_only_after_last_overlapping_context_exits(
    spark, configure
):
    key = "spark.sql.files.maxRecordsPerFile"
    configure({key: "5"})
    first_context = setting(spark, key, "7")
    second_context = setting(spark, key, "7")
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == "5"


def test_stream_quality_routing_writes_both_tables_without_sorting(
    spark, awkward_dir, sorts
):
    queries.streams.stream_quality_routing(spark, awkward_dir)
    assert sorts == [False, False]


def test_bronze_incremental_load_writes_without_sorting(spark, awkward_dir, sorts):
    queries.maintenance.bronze_incremental_load(spark, awkward_dir)
    assert sorts == [False, False]


def test_bronze_month_overwrite_writes_without_sorting(spark, awkward_dir, sorts):
    queries.maintenance.bronze_month_overwrite(spark, awkward_dir)
    assert sorts == [False, False]


def test_bronze_schema_evolution_writes_without_sorting(spark, awkward_dir, sorts):
    queries.maintenance.bronze_schema_evolution(spark, awkward_dir)
    assert sorts == [False, False]


def test_landing_zone_fill_writes_without_sorting(spark, awkward_dir, sorts):
    queries.layers.landing_zone_fill(spark, awkward_dir)
    assert set(sorts) == {False}

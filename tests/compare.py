"""Compare Spark and DuckDB results, ignoring row and column order."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from farelake.queries import crosscheck

TABLES = (
    "bronze_trips",
    "landing_wide",
    "landing_narrow",
    "landing_extended",
    "landing_reissue",
    "landing_text",
    "trip_corrections",
    "fetch_attempts",
    "taxi_zones",
)


@cache
def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in ``data_dir`` loaded.

    Tables are copied in through Arrow because DuckDB relies on Parquet statistics, which exclude NaN.
    """
    connection = duckdb.connect()
    for table in TABLES:
        connection.from_arrow(
            pq.read_table(Path(data_dir) / f"{table}.parquet")
        ).create(table)
    return connection


def query_duckdb(data_dir: str | Path, sql: str) -> pd.DataFrame:
    """Run a query in DuckDB with the cross-check CTEs available."""
    return connect(data_dir).sql(crosscheck.with_ctes(sql)).to_arrow_table().to_pandas()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, types and rows match the DuckDB result, within floating-point tolerance."""
    assert_tables_equal(actual.toArrow(), connection.sql(sql).to_arrow_table())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert sorted(actual.column_names) == sorted(expected.column_names)
    types = {field.name: field.type for field in actual.schema}
    assert types == {field.name: field.type for field in expected.schema}
    assert actual.num_rows == expected.num_rows

    # Sort by floating-point columns last so that rounding errors do not change the row order.
    columns = sorted(types, key=lambda name: (pa.types.is_floating(types[name]), name))
    for got, wanted in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        assert all(
            map(_values_match, got, wanted)
        ), f"{columns}: got {got}, wanted {wanted}"


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    sorted_table = table.sort_by([(name, "ascending") for name in columns])
    return list(zip(*(sorted_table[name].to_pylist() for name in columns)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

"""Check each built-in query against its reference SQL on standard, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

import pytest

from farelake import queries
from farelake.queries import crosscheck
from tests import compare

QUERIES = queries.get_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if crosscheck.statement(name)]

# Physical plan operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def check(spark, written_plans) -> Callable[[str, str], None]:
    """Run a query and validate its result, its plan and the plans of its intermediate writes."""

    def check_query(name: str, data_dir: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        plans = "".join([*written_plans, compare.get_query_plan(result_df)])
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]
        reference_sql = crosscheck.statement(name)
        if reference_sql:
            compare.assert_matches(result_df, compare.connect(data_dir), reference_sql)
        else:
            result_df.toArrow()

    return check_query


def test_every_sql_file_has_a_registered_query():
    files = (resources.files(queries) / "sql").iterdir()
    assert {file.name.removesuffix(".sql") for file in files} == set(QUERIES_WITH_SQL)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_on_standard_tables(check, test_data, name):
    check(name, str(test_data / "sf0.001"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_on_edge_case_tables_in_dst_time_zone(
    check, configure, awkward_dir, name
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    check(name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(check, empty_dir, name):
    check(name, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if "hourly_avg_passengers" in name]
)
def test_hourly_query_pushes_date_filter_down_to_bronze_scan(
    spark, test_data, written_plans, name
):
    result_df = QUERIES[name](spark, str(test_data / "sf0.001"))
    (plan,) = (
        plan
        for plan in (*written_plans, compare.get_query_plan(result_df))
        if "bronze_trips" in plan
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-05-01T00:00)" in plan

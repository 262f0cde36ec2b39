"""Test the CLI end to end, from ingestion to SQL queries."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from farelake import queries
from farelake.cli import main
from farelake.queries import crosscheck
from farelake.sources.datasets import DELIVERIES
from tests import compare


def test_separate_commands_build_maintain_and_query_lakehouse(
    spark, test_data, tmp_path, capsys
):
    data_dir = test_data / "sf0.001"

    def run_cli(command: str, *args: object) -> str:
        """Run a command with an empty catalog to simulate a new process, and return its stdout."""
        for layer in ("bronze", "silver", "gold"):
            spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")
        main([command, str(tmp_path / "lake"), *map(str, args)], spark)
        return capsys.readouterr().out

    def is_gold_up_to_date() -> bool:
        stale_rows_sql = """
            SELECT trip_year, trip_month, count(*) FROM silver.yellow_tripdata GROUP BY 1, 2
            EXCEPT SELECT trip_year, trip_month, qtd_corridas FROM gold.media_total_amount_por_mes
        """
        return "2023" not in run_cli("sql", stale_rows_sql)

    run_cli("land", *(data_dir / f"{name}.parquet" for name in DELIVERIES))
    assert "gold_hour" in run_cli("run")
    run_cli("month", 3)
    run_cli("compact")
    run_cli(
        "sql", "SELECT * FROM silver.yellow_tripdata", "--output", tmp_path / "answer"
    )
    expected = compare.connect(data_dir).sql(crosscheck.with_ctes("FROM landed_silver"))
    compare.assert_tables_equal(
        pq.read_table(tmp_path / "answer"), expected.to_arrow_table()
    )

    run_cli("correct", data_dir / "trip_corrections.parquet")
    run_cli("reissue", data_dir / "landing_reissue.parquet")
    assert "file_path" in run_cli("load")
    assert is_gold_up_to_date()
    check_output = run_cli("check")
    assert "true" in check_output and "false" not in check_output


def test_runs_registered_query_by_name(spark, test_data, capsys):
    main(["query", "bronze_month_counts", str(test_data / "sf0.001")], spark)
    assert "qtd" in capsys.readouterr().out


def test_lists_all_queries_with_descriptions(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(queries.get_queries())
    assert all(description.endswith(".") for _, description in lines)


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "."])
    assert "invalid choice" in capsys.readouterr().err

"""The command line: ``python -m farelake <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake import queries
from farelake.period import DEFAULT_PERIOD, Month, Period
from farelake.plans import (
    bronze,
    fetch,
    gold,
    landing,
    pipeline,
    reissue,
    repair,
    silver,
)
from farelake.quality import files
from farelake.schemas import CORRECTIONS, TRIP_MONTH
from farelake.session import create_session
from farelake.sources.lakehouse import Lakehouse


def _fetch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy each month's file into the landing zone, and list those that must be fetched again."""
    lake = _create_lakehouse(spark, args)
    log = fetch.fetch(lake, fetch.monthly_manifest(lake, args.url_pattern))
    return files.find_incomplete_fetches(log.read())


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill the landing zone from deliveries, skipping the months that are complete."""
    landing.fill(
        _create_lakehouse(spark, args),
        [spark.read.parquet(path) for path in args.deliveries],
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Build bronze, silver and gold from the landing zone, or continue a run that stopped."""
    lake = _create_lakehouse(spark, args)
    pipeline.run_layers(lake, through=args.through)
    return pipeline.layer_counts(lake) if args.through == "gold" else None


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build all layers from the sound landing files, and list those that were set aside."""
    lake = _create_lakehouse(spark, args)
    bronze.load_valid_files(lake)
    silver.build(lake, lake.bronze.read())
    gold.build(lake)
    return lake.table("bronze", bronze.REJECTED_FILES).read()


def _month(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the new landing files of one month, and bring silver and gold up to date with it."""
    return pipeline.run_month(
        _create_lakehouse(spark, args), Month(args.year, args.file_month)
    )


def _reissue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the file months of a reissued delivery in all layers."""
    lake = _create_lakehouse(spark, args)
    reissue.apply(lake, spark.read.parquet(args.delivery))
    return lake.monthly_amount.read()


def _correct(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge trip corrections into silver, and refresh gold."""
    lake = _create_lakehouse(spark, args)
    corrections = spark.read.schema(CORRECTIONS).parquet(args.corrections)
    pipeline.apply_corrections(lake, corrections)
    return lake.monthly_amount.read()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small files that appends have left in silver."""
    lake = _create_lakehouse(spark, args)
    silver.compact(lake)
    return lake.silver.file_sizes()


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare silver and gold with a full rebuild from bronze, month by month."""
    lake = _create_lakehouse(spark, args)
    job = repair.mend if args.mend else repair.check
    return job(lake, lake.bronze.read()).orderBy(*TRIP_MONTH)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement on the lakehouse's tables."""
    _create_lakehouse(spark, args).register()
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries on a data folder."""
    return queries.get_queries()[args.name](spark, args.data_dir)


def _create_lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    options = {
        name: getattr(args, name)
        for name in ("suffix", "managed_silver", "strict_file_month")
    }
    return Lakehouse(spark, args.root, Period(args.year, args.months), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelake", description="A lakehouse for taxi-trip files."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(handler, *, on_lake: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(handler.__name__.lstrip("_"), help=handler.__doc__)
        sub.set_defaults(handler=handler)
        sub.add_argument(
            "--show", type=int, default=50, help="number of result rows to print"
        )
        sub.add_argument("--output", help="new folder for the whole result, as Parquet")
        if on_lake:
            sub.add_argument("root", help="base folder of the lakehouse")
            sub.add_argument("--year", type=int, default=DEFAULT_PERIOD.year)
            sub.add_argument(
                "--months", type=int, nargs="+", default=DEFAULT_PERIOD.months
            )
            sub.add_argument(
                "--suffix", default="", help="added to the three database names"
            )
            sub.add_argument(
                "--managed-silver",
                action="store_true",
                help="let the catalog own silver's files",
            )
            sub.add_argument(
                "--strict-file-month",
                action=argparse.BooleanOptionalAction,
                help="count a row only in a file of its own pickup month; by default, if the last run did",
            )
        return sub

    command(_fetch).add_argument(
        "url_pattern", help="a file's URL, with {year} and {month:02d}"
    )
    command(_land).add_argument(
        "deliveries", nargs="+", help="one Parquet path per file layout"
    )
    command(_run).add_argument(
        "--through", choices=list(pipeline.LAYERS), default="gold"
    )
    command(_load)
    command(_month).add_argument("file_month", type=int, choices=range(1, 13))
    command(_reissue).add_argument("delivery", help="Parquet path of the reissued rows")
    command(_correct).add_argument(
        "corrections", help="Parquet path of the corrections"
    )
    command(_compact)
    command(_check).add_argument(
        "--mend", action="store_true", help="rewrite the months that differ"
    )
    command(_sql).add_argument("statement")
    query = command(_query, on_lake=False)
    query.add_argument("name", choices=list(queries.get_queries()), metavar="name")
    query.add_argument("data_dir", help="folder that holds the input tables")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, query in queries.get_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    result = args.handler(spark or create_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)

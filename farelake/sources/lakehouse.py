"""Lakehouse layers and their storage locations."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.period import DEFAULT_PERIOD, Period
from farelake.schemas import FILE_MONTH, TRIP_MONTH, TRIP_WEEK
from farelake.sources import scratch
from farelake.sources.landing import LandingZone
from farelake.sources.storage import Ledger, StoragePath
from farelake.sources.tables import Table

log = logging.getLogger(__name__)

# The table names that SQL users and dashboards rely on.
TRIPS_TABLE = "yellow_tripdata"
MONTHLY_AMOUNT_TABLE = "media_total_amount_por_mes"
HOURLY_PASSENGERS_TABLE = "media_passageiros_por_hora_maio"


class Lakehouse:
    """A landing zone and the bronze, silver and gold databases under one root folder.

    ``suffix`` is appended to the database names so that several lakehouses can share a catalog.
    ``managed_silver`` makes the silver trip table a managed table; an existing managed table is
    detected automatically. With ``strict_file_month``, silver only accepts rows whose pickup month
    matches their file's month; it defaults to the setting of the last full run.
    With ``weekly_silver``, a new silver table is also partitioned by week, so corrections
    rewrite only the affected weekly partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: Period = DEFAULT_PERIOD,
        *,
        suffix: str = "",
        managed_silver: bool = False,
        weekly_silver: bool = False,
        strict_file_month: bool | None = None,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root).absolute()
        self.period = period
        self.suffix = suffix
        self.runs = Ledger(self.root / "_runs")
        if strict_file_month is None:
            strict_file_month = (self.runs.latest() or {}).get(
                "strict_file_month", False
            )
        self.strict_file_month = strict_file_month
        managed_silver = managed_silver or self._has_managed("silver", TRIPS_TABLE)
        self._tables: dict[tuple[str, str], Table] = {}
        self.landing = LandingZone(spark, str(self.root / "landing" / TRIPS_TABLE))
        self.bronze = self.table("bronze", TRIPS_TABLE, FILE_MONTH)
        partition_columns = TRIP_WEEK if weekly_silver else TRIP_MONTH
        self.silver = self.table(
            "silver", TRIPS_TABLE, partition_columns, managed=managed_silver
        )
        self.monthly_amount = self.table("gold", MONTHLY_AMOUNT_TABLE)
        self.hourly_passengers = self.table("gold", HOURLY_PASSENGERS_TABLE)

    @classmethod
    def sandbox(
        cls, spark: SparkSession, period: Period = DEFAULT_PERIOD, **options: bool
    ) -> Lakehouse:
        """Create an empty lakehouse in the shared checkpoint folder, with unique database names."""
        folder = scratch.create_work_folder(spark)
        suffix = f"_{folder.name[:12]}"
        return cls(spark, str(folder), period, suffix=suffix, **options)

    def table(
        self,
        layer: str,
        name: str,
        partition_columns: Sequence[str] = (),
        *,
        managed: bool = False,
    ) -> Table:
        """Return the table ``name`` in the bronze, silver or gold layer. It may not exist yet."""
        if (layer, name) not in self._tables:
            self._tables[layer, name] = Table(
                self.spark,
                layer + self.suffix,
                name,
                location=None if managed else str(self.root / layer / name),
                database_location=str(self.root / "managed" / layer),
                month_columns=partition_columns,
            )
        return self._tables[layer, name]

    def publish(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_columns: Sequence[str] = (),
    ) -> Table:
        """Overwrite the table ``name`` in ``layer`` with ``df`` and return the table."""
        table = self.table(layer, name, partition_columns)
        table.replace(df)
        return table

    def register(self) -> list[str]:
        """Register all fully written tables in the session catalog and return their names.

        No files are modified, so this is safe while a job or a stream is running elsewhere.
        """
        registered_names = []
        for layer in ("bronze", "silver", "gold"):
            managed_names = (self.root / "managed" / layer).data_names()
            for name in sorted({*(self.root / layer).data_names(), *managed_names}):
                table = self.table(layer, name, managed=name in managed_names)
                if table.register():
                    registered_names.append(table.name)
                else:
                    log.warning(
                        "%s is left out: it is being changed, or that job was stopped",
                        table.name,
                    )
        return registered_names

    def _has_managed(self, layer: str, name: str) -> bool:
        folder = self.root / "managed" / layer / name
        return Table(self.spark, layer, name, location=str(folder)).exists()

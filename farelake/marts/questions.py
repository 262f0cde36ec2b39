"""The two standard reporting queries, in the DataFrame API and as SQL for end users.

They report the average trip amount by month and the average passenger count by hour of the day
in May.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import rules
from farelake.period import Month, Period, in_months
from farelake.schemas import PICKUP, SILVER, TRIP_MONTH, TRIP_ORDER
from farelake.sources.lakehouse import TRIPS_TABLE

MONTHLY_AMOUNT_SQL = """
    SELECT trip_year, trip_month,
           round(avg(total_amount), 2) AS media_total_amount,
           count(*) AS qtd_corridas
    FROM IDENTIFIER(:silver)
    GROUP BY ALL
    ORDER BY ALL
"""

HOURLY_PASSENGERS_SQL = """
    SELECT trip_hour,
           round(avg(passenger_count), 2) AS media_passenger_count,
           count(*) AS qtd_corridas
    FROM IDENTIFIER(:silver)
    WHERE trip_year = :year AND trip_month = :month
      AND (:stored OR tpep_pickup_datetime >= CAST(:first AS TIMESTAMP_NTZ)
                  AND tpep_pickup_datetime < CAST(:next AS TIMESTAMP_NTZ))
    GROUP BY ALL
    ORDER BY ALL
"""


def get_may_month(period: Period) -> Month:
    """Return May of the period's year, the month covered by the hourly passenger query."""
    return Month(period.year, 5)


def monthly_amount(silver: DataFrame) -> DataFrame:
    """Return the average trip amount and trip count for each pickup month."""
    return _mean_per_trip(silver, TRIP_MONTH, "total_amount")


def hourly_passengers(
    silver: DataFrame, month: Month, *, stored: bool = True
) -> DataFrame:
    """Return the average passenger count and trip count by hour of the day for ``month``.

    If silver is materialised (``stored``), the filter prunes partitions without reading pickup times.
    Otherwise it uses a pickup time range, which is pushed down to the bronze scan.
    """
    trips = silver.filter(
        in_months(TRIP_MONTH, [month]) if stored else rules.pickup_in_months([month])
    )
    return _mean_per_trip(trips, ("trip_hour",), "passenger_count")


def register_view(silver: DataFrame, name: str = TRIPS_TABLE) -> str:
    """Register the eight silver columns as a temporary view and return its ``name``."""
    silver.select(SILVER.names).createOrReplaceTempView(name)
    return name


def monthly_amount_sql(silver: DataFrame) -> DataFrame:
    """Run the SQL equivalent of :func:`monthly_amount`, sorted by month."""
    return silver.sparkSession.sql(
        MONTHLY_AMOUNT_SQL, {"silver": register_view(silver)}
    )


def hourly_passengers_sql(
    silver: DataFrame, month: Month, *, stored: bool = True
) -> DataFrame:
    """Run the SQL equivalent of :func:`hourly_passengers`, sorted by hour."""
    pickup_params = {
        "stored": stored,
        "first": str(month.start),
        "next": str(month.end),
    }
    params = {"silver": register_view(silver), **month._asdict(), **pickup_params}
    return silver.sparkSession.sql(HOURLY_PASSENGERS_SQL, params)


def preview(silver: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the earliest ``num_rows`` trips in a deterministic order.

    These fall within the first ``num_rows`` hours that have a pickup. Finding those hours needs no
    deduplication, so if silver is not yet materialised it is computed only for those hours.
    """
    hours = silver.select(F.window(PICKUP, "1 hour")["end"].alias("end")).distinct()
    cutoff = hours.orderBy("end").limit(num_rows).agg(F.max("end")).scalar()
    return silver.filter(F.col(PICKUP) < cutoff).orderBy(*TRIP_ORDER).limit(num_rows)


def _mean_per_trip(
    trips: DataFrame, group_cols: tuple[str, ...], measure: str
) -> DataFrame:
    mean = F.round(F.avg(measure), 2).alias(f"media_{measure}")
    return trips.groupBy(*group_cols).agg(mean, F.count("*").alias("qtd_corridas"))

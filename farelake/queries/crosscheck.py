"""Reference DuckDB SQL that the tests use to compute expected query results.

Each query's SQL is in ``sql/<query name>.sql``. It reads the input tables by name, may reference
the CTEs below, and favours readability over performance.
"""

from __future__ import annotations

import re
from importlib import resources

_SAFE_INT_CAST_SQL = "CASE WHEN {0} > -2147483649 AND {0} < 2147483648 THEN CAST(trunc({0}) AS INTEGER) END"

_VALIDATION_SQL = f"""
    SELECT *,
           {_SAFE_INT_CAST_SQL.format("VendorID")} AS vendor,
           {_SAFE_INT_CAST_SQL.format("passenger_count")} AS passengers,
           tpep_pickup_datetime AS pickup,
           tpep_dropoff_datetime AS dropoff,
           coalesce(passengers > 0, false) AS passengers_ok,
           coalesce(total_amount >= 0, false) AS amount_ok,
           coalesce(dropoff >= pickup, false) AS interval_ok,
           coalesce(year(pickup) = 2023 AND month(pickup) <= 5, false) AS period_ok,
           CASE WHEN NOT passengers_ok THEN 'passengers'
                WHEN NOT amount_ok THEN 'amount'
                WHEN NOT interval_ok THEN 'interval'
                WHEN NOT period_ok THEN 'period' END AS reason,
           CAST(year(pickup) AS INTEGER) AS trip_year,
           CAST(month(pickup) AS INTEGER) AS trip_month,
           CAST(hour(pickup) AS INTEGER) AS trip_hour
    FROM {{}}
"""

_SILVER_SQL = """
    SELECT DISTINCT vendor AS VendorID, passengers AS passenger_count, total_amount,
           tpep_pickup_datetime, tpep_dropoff_datetime, trip_year, trip_month, trip_hour
    FROM ({}) WHERE reason IS NULL
""".format(_VALIDATION_SQL)

# Shared CTEs in dependency order: each may reference earlier ones.
CTES = {
    "judged": _VALIDATION_SQL.format("bronze_trips"),
    "judged_corrections": _VALIDATION_SQL.format("trip_corrections"),
    "silver": _SILVER_SQL.format("bronze_trips"),
    "valid": "SELECT * FROM judged WHERE reason IS NULL AND isfinite(total_amount)",
    "distinct_valid": """
        SELECT DISTINCT * EXCLUDE (_source_file, _ingestion_timestamp, _year, _month) FROM valid
    """,
    "delivered": """
        SELECT * FROM landing_wide
        UNION ALL BY NAME SELECT * FROM landing_narrow
        UNION ALL BY NAME SELECT * REPLACE (
            make_timestamp(epoch_us(tpep_pickup_datetime)) AS tpep_pickup_datetime,
            make_timestamp(epoch_us(tpep_dropoff_datetime)) AS tpep_dropoff_datetime
        ) FROM landing_extended
    """,
    "delivered_silver": _SILVER_SQL.format("delivered"),
    "landed": "SELECT * FROM delivered WHERE file_year = 2023 AND file_month BETWEEN 1 AND 5",
    "landed_silver": _SILVER_SQL.format("landed"),
    "strict_landed_silver": _SILVER_SQL.format("landed")
    + "AND trip_month = file_month",
    "reissued": """
        SELECT *, false AS replaced FROM bronze_trips
        WHERE NOT EXISTS (FROM landing_reissue WHERE file_year = _year AND file_month = _month)
        UNION ALL BY NAME
        SELECT *, file_path AS _source_file, file_year AS _year, file_month AS _month,
               true AS replaced
        FROM landing_reissue
    """,
    "reissued_silver": _SILVER_SQL.format("reissued"),
    "amended": "SELECT * FROM reissued WHERE _year = 2023 AND _month BETWEEN 1 AND 5",
    "amended_silver": _SILVER_SQL.format("amended"),
    "winners": """
        SELECT vendor AS VendorID, passengers AS passenger_count, total_amount,
               tpep_pickup_datetime, tpep_dropoff_datetime, trip_year, trip_month, trip_hour,
               correction_id
        FROM judged_corrections WHERE reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY vendor, pickup, dropoff ORDER BY issued_at DESC, correction_id DESC) = 1
    """,
    "corrected_silver": """
        SELECT * FROM winners
        UNION ALL
        SELECT *, NULL FROM silver s
        WHERE NOT EXISTS (
            FROM winners w
            WHERE w.VendorID IS NOT DISTINCT FROM s.VendorID
              AND w.tpep_pickup_datetime = s.tpep_pickup_datetime
              AND w.tpep_dropoff_datetime = s.tpep_dropoff_datetime)
    """,
    "monthly_gold": """
        SELECT trip_year, trip_month, round(avg(total_amount), 2) AS media_total_amount,
               count(*) AS qtd_corridas
        FROM silver GROUP BY ALL
    """,
    "hourly_gold": """
        SELECT trip_hour,
               (200 * sum(passenger_count) + count(*)) // (2 * count(*)) / 100
                   AS media_passenger_count,
               count(*) AS qtd_corridas
        FROM silver WHERE trip_month = 5 GROUP BY ALL
    """,
}


def statement(query_name: str) -> str | None:
    """Return the full reference SQL for a query, or None if it has no plain SQL equivalent."""
    sql_file = resources.files(__package__) / "sql" / f"{query_name}.sql"
    return with_ctes(sql_file.read_text()) if sql_file.is_file() else None


def with_ctes(body: str) -> str:
    """Prepend the CTEs that ``body`` depends on, directly or transitively."""
    required_ctes: list[str] = []
    for name, definition in reversed(CTES.items()):
        if re.search(rf"\b(FROM|JOIN) {name}\b", " ".join([body, *required_ctes])):
            required_ctes.insert(0, f"{name} AS ({definition})")
    return (
        f"WITH {', '.join(required_ctes)}\nSELECT * FROM (\n{body}\n)"
        if required_ctes
        else body
    )

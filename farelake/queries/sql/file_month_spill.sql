SELECT _year, _month, trip_year, trip_month,
       (trip_year - _year) * 12 + trip_month - _month AS month_offset,
       count(*) AS qtd, count(*) FILTER (NOT filed_at_home) AS only_stray
FROM (
    SELECT *, bool_or(trip_year = _year AND trip_month = _month)
                  OVER (PARTITION BY VendorID, pickup, dropoff) AS filed_at_home
    FROM judged WHERE pickup IS NOT NULL
)
GROUP BY _year, _month, trip_year, trip_month

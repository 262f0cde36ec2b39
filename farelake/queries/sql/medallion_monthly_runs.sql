WITH runs AS (SELECT DISTINCT _year, _month FROM bronze_trips),
trips AS (
    SELECT trip_month, total_amount, min((_year, _month)) AS first_run
    FROM judged WHERE reason IS NULL
    GROUP BY vendor, passengers, total_amount, pickup, dropoff, trip_month
)
SELECT _year, _month, trip_month, count(*) FILTER (first_run = (_year, _month)) AS added,
       count(*) AS qtd_corridas, avg(total_amount) AS avg_total_amount
FROM runs JOIN trips ON first_run <= (_year, _month)
GROUP BY _year, _month, trip_month

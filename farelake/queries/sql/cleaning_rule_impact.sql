WITH kinds AS (
    SELECT DISTINCT vendor, passengers, total_amount, pickup, dropoff, trip_month,
           passengers_ok, amount_ok, interval_ok
    FROM judged WHERE period_ok
)
SELECT scenario, trip_month, count(*) AS trips,
       avg(total_amount) FILTER (isfinite(total_amount)) AS avg_total_amount
FROM (
    SELECT 'all_rules' AS scenario, trip_month, total_amount FROM silver
    UNION ALL SELECT 'no_dedup', trip_month, total_amount FROM judged WHERE reason IS NULL
    UNION ALL SELECT 'no_passenger_rule', trip_month, total_amount FROM kinds
              WHERE amount_ok AND interval_ok
    UNION ALL SELECT 'no_amount_rule', trip_month, total_amount FROM kinds
              WHERE passengers_ok AND interval_ok
    UNION ALL SELECT 'no_interval_rule', trip_month, total_amount FROM kinds
              WHERE passengers_ok AND amount_ok
)
GROUP BY ALL

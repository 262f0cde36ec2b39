SELECT 'amount_by_month' AS mart, trip_month AS bucket, round(avg(total_amount), 2) AS mean_value,
       count(*) AS qtd_corridas
FROM landed_silver GROUP BY trip_month
UNION ALL
SELECT 'passengers_by_hour', trip_hour,
       (200 * sum(passenger_count) + count(*)) // (2 * count(*)) / 100, count(*)
FROM landed_silver WHERE trip_month = 5 GROUP BY trip_hour

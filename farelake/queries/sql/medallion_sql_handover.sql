SELECT 'bronze' AS layer, file_month AS bucket, count(*) AS qtd, CAST(NULL AS DOUBLE) AS mean_value
FROM landed GROUP BY file_month
UNION ALL
SELECT 'silver', trip_month, count(*), NULL FROM strict_landed_silver GROUP BY trip_month
UNION ALL
SELECT 'gold_month', trip_month, count(*), round(avg(total_amount), 2)
FROM strict_landed_silver GROUP BY trip_month
UNION ALL
SELECT 'gold_hour', trip_hour, count(*), (200 * sum(passenger_count) + count(*)) // (2 * count(*)) / 100
FROM strict_landed_silver WHERE trip_month = 5 GROUP BY trip_hour

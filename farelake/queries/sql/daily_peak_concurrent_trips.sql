WITH steps AS (
    SELECT tpep_pickup_datetime AS instant, 1 AS step FROM silver
    UNION ALL SELECT tpep_dropoff_datetime, -1 FROM silver
    UNION ALL SELECT unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 DAY)), 0
)
SELECT CAST(instant AS DATE) AS trip_date, CAST(max(level) AS BIGINT) AS peak_trips,
       first(instant ORDER BY level DESC, instant) AS peak_at
FROM (SELECT instant, sum(step) OVER (ORDER BY instant) AS level FROM steps)
WHERE instant < TIMESTAMP '2023-06-01' AND level > 0
GROUP BY trip_date

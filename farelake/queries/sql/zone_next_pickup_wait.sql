SELECT location_id, dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (wait <= 3600) AS followed, avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM (
    SELECT d.DOLocationID AS location_id, CAST(hour(d.dropoff) AS INTEGER) AS dropoff_hour,
           (epoch_us(p.pickup) - epoch_us(d.dropoff)) / 1e6 AS wait
    FROM valid d ASOF LEFT JOIN valid p ON p.PULocationID = d.DOLocationID AND d.dropoff < p.pickup
    WHERE d.DOLocationID IS NOT NULL
)
GROUP BY ALL

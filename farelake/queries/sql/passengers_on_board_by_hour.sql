SELECT hour_start, count(*) AS trips, sum(hours) AS avg_cabs,
       sum(hours * passenger_count) AS avg_on_board
FROM (
    SELECT *, (epoch_us(least(tpep_dropoff_datetime, hour_start + INTERVAL 1 HOUR))
               - epoch_us(greatest(tpep_pickup_datetime, hour_start))) / 3600e6 AS hours
    FROM (
        SELECT *, unnest(range(date_trunc('hour', tpep_pickup_datetime),
                               least(tpep_dropoff_datetime, TIMESTAMP '2023-06-01'),
                               INTERVAL 1 HOUR)) AS hour_start
        FROM silver WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    )
)
GROUP BY hour_start

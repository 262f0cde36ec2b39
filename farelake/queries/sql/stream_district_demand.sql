SELECT window_start, district, count(*) AS trips, sum(total_amount) AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM valid LEFT JOIN taxi_zones ON location_id = PULocationID
)
GROUP BY ALL

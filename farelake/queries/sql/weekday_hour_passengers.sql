SELECT grid.*, count(passenger_count) AS trips,
       count(*) FILTER (passenger_count = 1) AS solo,
       count(*) FILTER (passenger_count = 2) AS pairs,
       count(*) FILTER (passenger_count IN (3, 4)) AS small_groups,
       count(*) FILTER (passenger_count >= 5) AS large_groups,
       avg(passenger_count) AS avg_passenger_count
FROM (
    SELECT CAST(n // 168 + 1 AS INTEGER) AS trip_month, CAST(n // 24 % 7 + 1 AS INTEGER) AS weekday,
           CAST(n % 24 AS INTEGER) AS trip_hour
    FROM range(840) numbers(n)
) grid
LEFT JOIN silver s
    ON s.trip_month = grid.trip_month AND s.trip_hour = grid.trip_hour
    AND isodow(tpep_pickup_datetime) = weekday
GROUP BY ALL

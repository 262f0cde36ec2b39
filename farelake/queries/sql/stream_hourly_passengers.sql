SELECT date_trunc('hour', pickup) AS hour_start, count(*) AS trips,
       CAST(sum(v.passengers) AS BIGINT) AS passengers, avg(v.passengers) AS avg_passenger_count,
       count(*) FILTER (_ingestion_timestamp >= make_date(trip_year, trip_month + 1, 15)) AS late_trips
FROM valid v GROUP BY hour_start

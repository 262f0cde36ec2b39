SELECT trip_month, a.district,
       CAST(row_number() OVER (PARTITION BY trip_month, a.district
                               ORDER BY count(*) DESC, PULocationID, DOLocationID) AS INTEGER) AS place,
       PULocationID, DOLocationID, a.zone_name AS pickup_zone, b.zone_name AS dropoff_zone,
       count(*) AS trips, avg(total_amount) AS avg_total_amount,
       avg((epoch_us(dropoff) - epoch_us(pickup)) / 60e6) AS avg_minutes
FROM distinct_valid
JOIN taxi_zones a ON a.location_id = PULocationID
JOIN taxi_zones b ON b.location_id = DOLocationID
GROUP BY trip_month, a.district, PULocationID, DOLocationID, a.zone_name, b.zone_name
QUALIFY place <= 10

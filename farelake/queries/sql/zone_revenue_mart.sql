SELECT trip_month, PULocationID, location_id IS NOT NULL AS known_zone, district, zone_name,
       count(*) AS trips, sum(total_amount) AS revenue, avg(total_amount) AS avg_total_amount,
       sum(total_amount) / nullif(sum(sum(total_amount)) OVER (PARTITION BY trip_month), 0)
           AS revenue_share
FROM distinct_valid LEFT JOIN taxi_zones ON location_id = PULocationID
GROUP BY trip_month, PULocationID, location_id, district, zone_name

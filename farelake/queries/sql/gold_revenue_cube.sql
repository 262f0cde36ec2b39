SELECT CAST(grouping(trip_month, VendorID, trip_hour) AS INTEGER) AS level,
       trip_month, VendorID, trip_hour, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers, sum(total_amount) AS revenue,
       avg(total_amount) AS avg_total_amount
FROM silver
GROUP BY CUBE (trip_month, VendorID, trip_hour)
HAVING count(*) > 0

SELECT PULocationID, DOLocationID, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       total_amount, route_trips, q1, q3
FROM valid JOIN (
    SELECT PULocationID, DOLocationID, count(*) AS route_trips,
           list_sort(list(total_amount))[(count(*) + 3) // 4] AS q1,
           list_sort(list(total_amount))[(3 * count(*) + 3) // 4] AS q3
    FROM valid GROUP BY PULocationID, DOLocationID
) USING (PULocationID, DOLocationID)
WHERE route_trips >= 5 AND total_amount - (q3 + 3 * (q3 - q1)) > 0.005

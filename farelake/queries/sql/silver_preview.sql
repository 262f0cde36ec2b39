SELECT * FROM silver
ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime, VendorID NULLS FIRST, passenger_count,
         total_amount
LIMIT 10

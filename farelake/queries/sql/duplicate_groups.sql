SELECT vendor AS VendorID, passengers AS passenger_count, total_amount,
       tpep_pickup_datetime, tpep_dropoff_datetime, count(*) AS copies,
       count(DISTINCT _source_file) AS files, count(DISTINCT _ingestion_timestamp) AS loads,
       count(DISTINCT (trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
                       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                       improvement_surcharge, congestion_surcharge, airport_fee)) AS variants
FROM judged
GROUP BY vendor, passengers, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
HAVING count(*) > 1

SELECT DISTINCT vendor AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       passengers AS passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       trip_year, trip_month, trip_hour
FROM judged
WHERE reason IS NULL

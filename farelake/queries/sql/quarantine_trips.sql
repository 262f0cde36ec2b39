SELECT reason, VendorID, passenger_count, total_amount, tpep_pickup_datetime,
       tpep_dropoff_datetime, _source_file, _year, _month
FROM judged WHERE reason IS NOT NULL

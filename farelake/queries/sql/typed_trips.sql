SELECT vendor AS VendorID, passengers AS passenger_count, total_amount,
       tpep_pickup_datetime, tpep_dropoff_datetime,
       passengers_ok, amount_ok, interval_ok, period_ok, trip_year, trip_month, trip_hour
FROM judged

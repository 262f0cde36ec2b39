SELECT DISTINCT vendor AS VendorID, passengers AS passenger_count, total_amount,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_year, trip_month, trip_hour
FROM judged
WHERE reason IS NULL AND trip_year = _year AND trip_month = _month

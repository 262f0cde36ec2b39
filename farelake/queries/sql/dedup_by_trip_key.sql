SELECT vendor AS VendorID, passengers AS passenger_count, total_amount,
       tpep_pickup_datetime, tpep_dropoff_datetime, _ingestion_timestamp,
       count(*) OVER (PARTITION BY vendor, pickup, dropoff) AS records
FROM judged
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY vendor, pickup, dropoff
    ORDER BY _ingestion_timestamp DESC, total_amount DESC, passengers DESC) = 1

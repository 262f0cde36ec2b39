SELECT DISTINCT correction_id, c.VendorID, c.tpep_pickup_datetime, c.tpep_dropoff_datetime,
       issued_at, b.total_amount AS old_amount, c.total_amount AS new_amount
FROM trip_corrections c
JOIN bronze_trips b
    ON b.VendorID IS NOT DISTINCT FROM c.VendorID
    AND b.tpep_pickup_datetime = c.tpep_pickup_datetime
    AND b.tpep_dropoff_datetime = c.tpep_dropoff_datetime
WHERE issued_at BETWEEN c.tpep_pickup_datetime AND c.tpep_pickup_datetime + INTERVAL 90 DAY

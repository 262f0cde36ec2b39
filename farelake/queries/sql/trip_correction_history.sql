SELECT correction_id, vendor AS VendorID, passengers AS passenger_count, total_amount,
       pickup AS tpep_pickup_datetime, dropoff AS tpep_dropoff_datetime,
       CAST(row_number() OVER trip AS INTEGER) AS version,
       issued_at AS valid_from, lead(issued_at) OVER trip AS valid_to,
       lead(issued_at) OVER trip IS NULL AS is_current
FROM (SELECT DISTINCT * FROM judged_corrections WHERE reason IS NULL)
WINDOW trip AS (PARTITION BY vendor, pickup, dropoff ORDER BY issued_at, correction_id)

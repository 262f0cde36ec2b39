SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM amended_silver s
WHERE NOT EXISTS (
    FROM winners w
    WHERE w.VendorID IS NOT DISTINCT FROM s.VendorID
      AND w.tpep_pickup_datetime = s.tpep_pickup_datetime
      AND w.tpep_dropoff_datetime = s.tpep_dropoff_datetime)

SELECT r.VendorID, r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.PULocationID, r.DOLocationID,
       r.total_amount, count(c._source_file) > 0 AS matched,
       min(r._ingestion_timestamp) AS refund_loaded_at,
       min(c._ingestion_timestamp) AS charge_loaded_at
FROM judged r
LEFT JOIN bronze_trips c
    ON c.total_amount = -r.total_amount
    AND c.tpep_pickup_datetime = r.pickup AND c.tpep_dropoff_datetime = r.dropoff
    AND c.VendorID IS NOT DISTINCT FROM r.VendorID
    AND c.PULocationID IS NOT DISTINCT FROM r.PULocationID
    AND c.DOLocationID IS NOT DISTINCT FROM r.DOLocationID
WHERE r.total_amount < 0 AND isfinite(r.total_amount)
  AND r.pickup IS NOT NULL AND r.dropoff IS NOT NULL
GROUP BY ALL

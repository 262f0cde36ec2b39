WITH stripped AS (
    SELECT file_path, trim(vendorid, ' ') AS v, trim(passenger_count, ' ') AS p,
           trim(total_amount, ' ') AS a, trim(tpep_pickup_datetime, ' ') AS t1,
           trim(tpep_dropoff_datetime, ' ') AS t2,
           '[+-]?[0-9]+(\.[0-9]+)?' AS number,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]' AS clock
    FROM landing_text
)
SELECT file_path,
       CASE WHEN regexp_full_match(v, number)
            THEN TRY_CAST(split_part(v, '.', 1) AS INTEGER) END AS VendorID,
       CASE WHEN regexp_full_match(p, number)
            THEN TRY_CAST(split_part(p, '.', 1) AS INTEGER) END AS passenger_count,
       CASE WHEN regexp_full_match(a, number) THEN TRY_CAST(a AS DOUBLE) END AS total_amount,
       CASE WHEN regexp_full_match(t1, clock) AND t1 >= '0001'
            THEN TRY_CAST(t1 AS TIMESTAMP) END AS tpep_pickup_datetime,
       CASE WHEN regexp_full_match(t2, clock) AND t2 >= '0001'
            THEN TRY_CAST(t2 AS TIMESTAMP) END AS tpep_dropoff_datetime,
       concat_ws(',',
           CASE WHEN v <> '' AND VendorID IS NULL THEN 'VendorID' END,
           CASE WHEN p <> '' AND passenger_count IS NULL THEN 'passenger_count' END,
           CASE WHEN a <> '' AND total_amount IS NULL THEN 'total_amount' END,
           CASE WHEN t1 <> '' AND tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime' END,
           CASE WHEN t2 <> '' AND tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime' END
       ) AS bad_columns
FROM stripped

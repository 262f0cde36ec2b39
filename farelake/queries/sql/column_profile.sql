SELECT _year, _month, column_name,
       count(*) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER (NOT isfinite(value)) AS non_finite_rows,
       count(*) FILTER (isfinite(value)) AS finite_rows,
       count(*) FILTER (isfinite(value) AND value < 0) AS negative_rows,
       count(DISTINCT value) FILTER (isfinite(value)) AS distinct_values,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM (
    SELECT _year, _month,
           CAST(COLUMNS(* EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag,
                                   _source_file, _ingestion_timestamp, _year, _month)) AS DOUBLE)
    FROM bronze_trips
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (_year, _month))))
GROUP BY ALL

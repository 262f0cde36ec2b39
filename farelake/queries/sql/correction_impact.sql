WITH old AS (
    SELECT trip_year, trip_month, count(*) AS trips,
           avg(total_amount) FILTER (isfinite(total_amount)) AS avg_amount_before
    FROM silver GROUP BY ALL
), new AS (
    SELECT trip_year, trip_month, count(*) AS trips_after, count(correction_id) AS corrected_trips,
           avg(total_amount) FILTER (isfinite(total_amount)) AS avg_amount_after
    FROM corrected_silver GROUP BY ALL
)
SELECT new.*, avg_amount_before, coalesce(trips, 0) AS trips_before,
       trips_before + corrected_trips - trips_after AS replaced_trips
FROM new LEFT JOIN old USING (trip_year, trip_month)

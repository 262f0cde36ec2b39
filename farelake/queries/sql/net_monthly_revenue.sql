SELECT trip_year, trip_month, count(*) AS trips, count(*) FILTER (refunded) AS refunded_trips,
       sum(total_amount) AS gross_revenue,
       coalesce(sum(total_amount) FILTER (NOT refunded), 0) AS net_revenue,
       avg(total_amount) FILTER (NOT refunded) AS net_avg_amount
FROM (
    SELECT *, EXISTS (
        FROM judged r
        WHERE r.total_amount < 0 AND r.total_amount = -s.total_amount
          AND r.vendor IS NOT DISTINCT FROM s.VendorID
          AND r.pickup = s.tpep_pickup_datetime AND r.dropoff = s.tpep_dropoff_datetime
    ) AS refunded
    FROM silver s WHERE isfinite(total_amount)
)
GROUP BY trip_year, trip_month

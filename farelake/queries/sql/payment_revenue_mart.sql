SELECT trip_month, VendorID, payment_type, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY trip_month) AS trip_share,
       sum(total_amount) AS revenue,
       coalesce(sum(fare_amount) FILTER (isfinite(fare_amount)), 0) AS fares,
       coalesce(sum(tip_amount) FILTER (isfinite(tip_amount)), 0) AS tips,
       coalesce(sum(tolls_amount) FILTER (isfinite(tolls_amount)), 0) AS tolls,
       coalesce(sum(airport_fee) FILTER (isfinite(airport_fee)), 0) AS airport_fees,
       CASE WHEN fares > 0 THEN tips / fares END AS tip_rate
FROM distinct_valid GROUP BY trip_month, VendorID, payment_type

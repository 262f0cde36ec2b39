SELECT trip_month, count(*) AS trips,
       quantile_cont(total_amount, 0.25) AS p25, quantile_cont(total_amount, 0.5) AS p50,
       quantile_cont(total_amount, 0.75) AS p75, quantile_cont(total_amount, 0.95) AS p95,
       quantile_cont(total_amount, 0.99) AS p99
FROM silver WHERE isfinite(total_amount) GROUP BY trip_month

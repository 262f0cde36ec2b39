WITH days AS (
    SELECT DATE '2023-01-01' + CAST(n AS INTEGER) AS trip_date, count(trip_month) AS trips,
           coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue
    FROM range(151) numbers(n)
    LEFT JOIN silver ON dayofyear(tpep_pickup_datetime) = n + 1
    GROUP BY n
)
SELECT *, avg(revenue) OVER (ORDER BY trip_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY month(trip_date) ORDER BY trip_date) AS month_to_date,
       revenue / nullif(lag(revenue, 7) OVER (ORDER BY trip_date), 0) AS week_ratio
FROM days

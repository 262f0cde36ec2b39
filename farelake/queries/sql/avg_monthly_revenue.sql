SELECT trip_year, trip_month, sum(total_amount) AS month_revenue,
       avg(sum(total_amount)) OVER () AS avg_monthly_revenue
FROM silver GROUP BY trip_year, trip_month

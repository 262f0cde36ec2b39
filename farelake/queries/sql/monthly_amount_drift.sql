WITH sides AS (
    SELECT trip_month, total_amount, 1 AS own FROM silver WHERE isfinite(total_amount)
    UNION ALL SELECT trip_month + 1, total_amount, 0 FROM silver WHERE isfinite(total_amount)
)
SELECT trip_month, CAST(sum(own) AS BIGINT) AS trips, CAST(sum(1 - own) AS BIGINT) AS previous_trips,
       max(gap) AS max_gap
FROM (
    SELECT *, abs(sum(own) OVER upto / sum(own) OVER pair
                  - sum(1 - own) OVER upto / sum(1 - own) OVER pair) AS gap
    FROM sides
    WINDOW pair AS (PARTITION BY trip_month), upto AS (PARTITION BY trip_month ORDER BY total_amount)
)
GROUP BY trip_month
HAVING min(own) < max(own)

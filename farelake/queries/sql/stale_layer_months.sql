WITH changed AS (
    (FROM silver EXCEPT FROM reissued_silver) UNION ALL (FROM reissued_silver EXCEPT FROM silver)
), both_sides AS (
    SELECT *, true AS is_stored FROM silver UNION ALL SELECT *, false FROM reissued_silver
), figures AS (
    SELECT trip_month, -1 AS hour, count(*) AS trips, round(avg(total_amount), 2) AS mean
    FROM both_sides GROUP BY trip_month, is_stored
    UNION ALL
    SELECT trip_month, trip_hour, count(*), (200 * sum(passenger_count) + count(*)) // (2 * count(*))
    FROM both_sides WHERE trip_month = 5 GROUP BY trip_month, trip_hour, is_stored
), stale_figures AS (
    SELECT trip_month FROM figures GROUP BY trip_month, hour, trips, mean HAVING count(*) = 1
)
SELECT trip_year, trip_month,
       count(*) FILTER (NOT is_stored) AS expected_trips,
       count(*) FILTER (is_stored) AS silver_trips,
       count(*) FILTER (is_stored) AS gold_trips,
       trip_month NOT IN (SELECT trip_month FROM changed) AS silver_current,
       trip_month NOT IN (SELECT trip_month FROM stale_figures) AS gold_current
FROM both_sides
GROUP BY trip_year, trip_month

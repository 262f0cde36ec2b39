SELECT 'delete' AS change, * EXCLUDE (trip_year, trip_hour)
FROM (FROM silver EXCEPT FROM reissued_silver)
UNION ALL
SELECT 'insert', * EXCLUDE (trip_year, trip_hour)
FROM (FROM reissued_silver EXCEPT FROM silver)

SELECT _year, _month, rule, count(*) AS checked_rows, count(*) FILTER (violated) AS violations,
       violations / checked_rows AS violation_share, violations = 0 AS passed
FROM (
    SELECT _year, _month,
           passenger_count IS NULL AS passengers_null,
           passenger_count IS NOT NULL AND NOT passengers_ok AS passengers_invalid,
           total_amount IS NULL AS amount_null,
           total_amount < 0 AS amount_negative,
           CAST(total_amount AS VARCHAR) LIKE '%nan' AS amount_nan,
           pickup IS NULL AS pickup_null,
           dropoff IS NULL AS dropoff_null,
           dropoff < pickup AS dropoff_before_pickup,
           pickup IS NOT NULL AND NOT period_ok AS outside_period,
           trip_year <> _year OR trip_month <> _month AS outside_file_month
    FROM judged
) UNPIVOT INCLUDE NULLS (violated FOR rule IN (COLUMNS(* EXCLUDE (_year, _month))))
GROUP BY _year, _month, rule

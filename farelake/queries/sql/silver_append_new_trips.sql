SELECT trip_year, trip_month,
       count(*) FILTER (stored) AS rows_before,
       count(*) FILTER (stored AND offered) AS already_there,
       count(*) FILTER (NOT stored) AS inserted,
       count(*) AS rows_after
FROM (
    SELECT * EXCLUDE (side), bool_or(side = 'stored') AS stored, bool_or(side = 'offered') AS offered
    FROM (SELECT *, 'stored' AS side FROM silver UNION ALL SELECT *, 'offered' FROM delivered_silver)
    GROUP BY ALL
)
GROUP BY ALL

SELECT file_year, file_month, file_year = 2023 AND file_month BETWEEN 1 AND 5 AS in_period,
       count(DISTINCT file_path) AS known_files
FROM (
    SELECT file_year, file_month, file_path FROM fetch_attempts
    UNION ALL SELECT 2023, unnest([1, 2, 3, 4, 5]), NULL
)
WHERE NOT EXISTS (FROM bronze_trips WHERE _year = file_year AND _month = file_month)
GROUP BY file_year, file_month

SELECT CAST(run AS INTEGER) AS run, 2023 AS file_year, CAST(month AS INTEGER) AS file_month,
       CASE WHEN landed_rows = 0 THEN 'missing' WHEN run = 1 THEN 'written' ELSE 'skipped' END
           AS action,
       landed_rows
FROM (
    SELECT unnest([1, 2]) AS run, month,
           (SELECT count(*) FROM landed WHERE file_month = month) AS landed_rows
    FROM range(1, 6) months(month)
)

WITH tries AS (
    SELECT *,
           coalesce(http_status = 200 AND finished_at IS NOT NULL
                    AND coalesce(expected_bytes, written_bytes) = written_bytes, false) AS complete,
           row_number() OVER in_order AS tries,
           first_value(complete) OVER in_order AS complete_at_once
    FROM fetch_attempts
    WINDOW in_order AS (PARTITION BY file_path ORDER BY started_at, attempt_id)
    QUALIFY tries = count(*) OVER (PARTITION BY file_path)
)
SELECT file_year, file_month, count(*) AS files, CAST(sum(tries) AS BIGINT) AS attempts,
       count(*) FILTER (complete_at_once) AS first_try_files,
       count(*) FILTER (complete) AS landed_files,
       CAST(coalesce(sum(written_bytes) FILTER (complete), 0) AS BIGINT) AS landed_bytes,
       CAST(coalesce(sum(declared_rows) FILTER (complete), 0) AS BIGINT) AS declared_rows
FROM tries GROUP BY file_year, file_month

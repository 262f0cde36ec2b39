WITH tries AS (
    SELECT *, coalesce(http_status = 200 AND finished_at IS NOT NULL
                       AND coalesce(expected_bytes = written_bytes, true), false) AS complete
    FROM fetch_attempts
)
SELECT file_path, file_year, file_month,
       CASE WHEN written_bytes > 0 THEN 'partial' ELSE 'absent' END AS state, attempt_id,
       count(*) OVER file AS attempts, bool_or(complete) OVER file AS was_complete, error_text
FROM tries
WINDOW file AS (PARTITION BY file_path)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY started_at DESC, attempt_id DESC) = 1
    AND NOT complete

SELECT *,
       CASE WHEN attempts = 0 THEN 'not_logged' WHEN loaded_rows = 0 THEN 'not_loaded'
            WHEN loads > 1 THEN 'reloaded' WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN loaded_rows < declared_rows THEN 'short'
            WHEN loaded_rows > declared_rows THEN 'over' ELSE 'ok' END AS status
FROM (
    SELECT file_path, count(attempt_id) AS attempts,
           first(declared_rows ORDER BY started_at DESC, attempt_id DESC)
               FILTER (declared_rows IS NOT NULL) AS declared_rows,
           count(_ingestion_timestamp) AS loaded_rows, count(DISTINCT _ingestion_timestamp) AS loads
    FROM (
        SELECT * FROM fetch_attempts
        UNION ALL BY NAME SELECT _source_file AS file_path, _ingestion_timestamp FROM bronze_trips
    )
    GROUP BY file_path
)

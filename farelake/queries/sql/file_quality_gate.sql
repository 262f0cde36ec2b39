SELECT _source_file, count(*) AS file_rows,
       count(*) FILTER (NOT (passengers_ok AND amount_ok AND interval_ok)) AS bad_rows,
       bad_rows / file_rows AS bad_share, 5 * bad_rows > file_rows AS held
FROM judged GROUP BY _source_file

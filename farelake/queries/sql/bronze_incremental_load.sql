SELECT _year, _month, _source_file, count(*) AS qtd, count(airport_fee) AS airport_fee_rows,
       false AS is_new
FROM bronze_trips GROUP BY ALL
UNION ALL
SELECT file_year, file_month, file_path, count(*), count(airport_fee), true
FROM delivered
WHERE file_path NOT IN (SELECT _source_file FROM bronze_trips)
GROUP BY ALL

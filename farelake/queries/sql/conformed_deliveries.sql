SELECT * EXCLUDE (file_path, file_year, file_month),
       file_path AS _source_file, file_year AS _year, file_month AS _month
FROM delivered

SELECT file_year AS _year, file_month AS _month, file_path AS _source_file, count(*) AS qtd,
       count(airport_fee) AS airport_fee_rows, count(booking_fee) AS booking_fee_rows,
       max(tpep_pickup_datetime) AS last_pickup
FROM delivered GROUP BY ALL

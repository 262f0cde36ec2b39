SELECT _year, _month, count(*) AS qtd,
       count(*) FILTER (isfinite(booking_fee)) AS booking_fee_rows,
       sum(booking_fee) FILTER (isfinite(booking_fee)) AS booking_fee_sum,
       count(*) FILTER (isfinite(airport_fee)) AS airport_fee_rows,
       sum(airport_fee) FILTER (isfinite(airport_fee)) AS airport_fee_sum
FROM (
    SELECT _year, _month, airport_fee FROM bronze_trips
    UNION ALL BY NAME
    SELECT file_year AS _year, file_month AS _month, booking_fee FROM landing_extended
)
GROUP BY ALL

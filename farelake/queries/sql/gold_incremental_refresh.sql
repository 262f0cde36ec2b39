SELECT fresh.*, old.media_total_amount AS previous_media, old.qtd_corridas AS previous_qtd
FROM (
    SELECT trip_year, trip_month, round(avg(total_amount), 2) AS media_total_amount,
           count(*) AS qtd_corridas
    FROM reissued_silver GROUP BY ALL
) fresh
LEFT JOIN monthly_gold old USING (trip_year, trip_month)

SELECT trip_year, trip_month, count(*) AS qtd FROM silver GROUP BY ALL

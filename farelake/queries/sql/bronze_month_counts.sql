SELECT _year, _month, count(*) AS qtd FROM bronze_trips GROUP BY ALL

SELECT _year, _month, count(*) AS qtd, count(DISTINCT _source_file) AS files,
       sum(total_amount) FILTER (isfinite(total_amount)) AS amount_sum, replaced
FROM reissued GROUP BY ALL

SELECT load_date, outcome, count(*) AS qtd,
       count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS share
FROM (
    SELECT CAST(_ingestion_timestamp AS DATE) AS load_date, coalesce(reason, 'accepted') AS outcome
    FROM judged
)
GROUP BY load_date, outcome

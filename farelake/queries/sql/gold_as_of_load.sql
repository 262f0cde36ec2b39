WITH trips AS (
    SELECT trip_month, total_amount, min(CAST(_ingestion_timestamp AS DATE)) AS known
    FROM judged WHERE reason IS NULL
    GROUP BY vendor, passengers, total_amount, pickup, dropoff, trip_month
)
SELECT trip_month, load_date, count(*) FILTER (known = load_date) AS new_trips,
       count(*) AS qtd_corridas, avg(total_amount) AS avg_total_amount
FROM (SELECT DISTINCT trip_month, known AS load_date FROM trips) JOIN trips USING (trip_month)
WHERE known <= load_date
GROUP BY trip_month, load_date

SELECT PULocationID, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trips,
       sum(total_amount) AS revenue
FROM (
    SELECT *, count(*) FILTER (pickup > previous + INTERVAL 10 MINUTE)
                  OVER (PARTITION BY PULocationID ORDER BY pickup) AS spell
    FROM (
        SELECT *, lag(pickup) OVER (PARTITION BY PULocationID ORDER BY pickup) AS previous
        FROM valid WHERE PULocationID IS NOT NULL
    )
)
GROUP BY PULocationID, spell

SELECT PULocationID, DOLocationID, count(*) AS est_trips,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_trips
FROM valid WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID
QUALIFY 500 * est_trips >= total_trips

WITH RECURSIVE records AS (
    SELECT row_number() OVER (ORDER BY p, d, VendorID, PULocationID, DOLocationID) AS id, *
    FROM (
        SELECT DISTINCT VendorID, PULocationID, DOLocationID,
               tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d
        FROM bronze_trips
    )
    WHERE COLUMNS(*) IS NOT NULL
),
links AS (
    SELECT a.id AS a, b.id AS b
    FROM records a JOIN records b USING (VendorID, PULocationID, DOLocationID)
    WHERE a.id <> b.id
      AND abs(epoch_us(a.p) - epoch_us(b.p)) <= 5000000
      AND abs(epoch_us(a.d) - epoch_us(b.d)) <= 5000000
),
reach(a, b) AS (
    SELECT a, b FROM links
    UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
)
SELECT r.VendorID, r.PULocationID, r.DOLocationID,
       r.p AS tpep_pickup_datetime, r.d AS tpep_dropoff_datetime,
       head.p AS first_pickup, head.d AS first_dropoff, cluster_size
FROM (SELECT a, min(b) AS earliest, count(*) AS cluster_size FROM reach GROUP BY a)
JOIN records r ON r.id = a
JOIN records head ON head.id = earliest

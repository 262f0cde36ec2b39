WITH days AS (
    SELECT VendorID, CAST(pickup AS DATE) AS trip_date, 1 AS n
    FROM judged WHERE period_ok AND VendorID IS NOT NULL
), counts AS (
    SELECT VendorID, trip_date, CAST(sum(n) AS BIGINT) AS trips
    FROM (FROM days
          UNION ALL
          SELECT VendorID, DATE '2023-01-01' + CAST(unnest(range(151)) AS INTEGER), 0
          FROM (SELECT DISTINCT VendorID FROM days))
    GROUP BY ALL
), compared AS (
    SELECT *, median(trips) OVER (PARTITION BY VendorID, isodow(trip_date)) AS usual_trips FROM counts
)
SELECT *,
       5 * greatest(median(abs(trips - usual_trips)) OVER (PARTITION BY VendorID), sqrt(usual_trips + 1))
           AS tolerance,
       if(trips < usual_trips, 'shortfall', 'surplus') AS kind
FROM compared
QUALIFY abs(trips - usual_trips) > tolerance

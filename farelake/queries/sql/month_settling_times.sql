SELECT trip_month, trips,
       days[(50 * trips + 99) // 100] AS days_to_50, days[(90 * trips + 99) // 100] AS days_to_90,
       days[(99 * trips + 99) // 100] AS days_to_99, days[trips] AS days_to_100
FROM (
    SELECT trip_month, count(*) AS trips, list_sort(list(CAST(delay AS INTEGER))) AS days
    FROM (
        SELECT trip_month, min(CAST(_ingestion_timestamp AS DATE)) - last_day(pickup) AS delay
        FROM judged WHERE reason IS NULL
        GROUP BY vendor, passengers, total_amount, pickup, dropoff, trip_month
    )
    GROUP BY trip_month
)

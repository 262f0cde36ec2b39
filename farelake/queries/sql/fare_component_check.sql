SELECT _year, _month, VendorID, count(*) AS checked_rows,
       count(*) FILTER (gap > 0.005) AS over_rows, count(*) FILTER (gap < -0.005) AS under_rows,
       coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS gap_sum
FROM (
    SELECT *, total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
                  + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
                  + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
                  + coalesce(airport_fee, 0)) AS gap
    FROM bronze_trips
)
WHERE isfinite(gap)
GROUP BY ALL

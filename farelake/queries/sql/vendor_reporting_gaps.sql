SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT VendorID, lag(pickup) OVER (PARTITION BY VendorID ORDER BY pickup) AS gap_start,
           pickup AS gap_end
    FROM judged WHERE VendorID IS NOT NULL AND period_ok
)
WHERE gap_end > gap_start + INTERVAL 2 HOUR

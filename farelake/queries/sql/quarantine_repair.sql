SELECT _year, _month, reason, count(*) AS quarantined, count(*) FILTER (sound) AS repaired,
       count(*) FILTER (NOT sound) AS still_bad, count(*) FILTER (sound IS NULL) AS uncorrected
FROM (
    SELECT *, (
        SELECT bool_or(c.reason IS NULL) FROM judged_corrections c
        WHERE c.VendorID IS NOT DISTINCT FROM j.VendorID
          AND c.pickup IS NOT DISTINCT FROM j.pickup AND c.dropoff IS NOT DISTINCT FROM j.dropoff
    ) AS sound
    FROM judged j WHERE reason IS NOT NULL
)
GROUP BY ALL

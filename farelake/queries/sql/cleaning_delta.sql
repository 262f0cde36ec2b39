SELECT count(*) AS rows_before, (SELECT count(*) FROM silver) AS rows_after,
       count(*) - (SELECT count(*) FROM silver) AS rows_removed, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL) - (SELECT count(*) FROM silver) AS duplicates
FROM judged

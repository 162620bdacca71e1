-- The distinct updates that count, with their process and what they add to their series' total.
SELECT *, epoch_ms(ts) AS ms, regexp_extract(metric_name, '^[^.]*\.[^.]*') AS process,
       CASE WHEN kind IN ('counter', 'meter') THEN amount WHEN kind != 'gauge' THEN 1 END AS step
FROM (SELECT DISTINCT * FROM observations)
WHERE metric_name LIKE '%.%.%' AND (kind = 'gauge' OR amount IS NOT NULL)

SELECT application_id, a.metric AS metric_a, b.metric AS metric_b, count(*) AS samples,
       CASE WHEN min(a.value) = max(a.value) OR min(b.value) = max(b.value) THEN NULL
            WHEN abs(corr(a.value, b.value)) < 1e-9 THEN 0 ELSE corr(a.value, b.value) END AS correlation
FROM numeric_gauges a JOIN numeric_gauges b USING (application_id, executor_id, ms)
WHERE a.metric < b.metric
GROUP BY application_id, a.metric, b.metric
HAVING count(*) >= 10

WITH samples AS (
    SELECT application_id, executor_id, ms, u.value / m.value AS fill, fill >= 0.9 AS high,
           row_number() OVER (PARTITION BY application_id, executor_id ORDER BY ms)
           - row_number() OVER (PARTITION BY application_id, executor_id, high ORDER BY ms) AS stretch
    FROM numeric_gauges u JOIN numeric_gauges m USING (application_id, executor_id, ms)
    WHERE u.metric = 'jvm.heap.used' AND m.metric = 'jvm.heap.max' AND m.value > 0
)
SELECT application_id, executor_id, epoch_ms(min(ms)) AS start_ts, epoch_ms(max(ms)) AS end_ts, count(*) AS samples,
       max(fill) AS peak_fill
FROM samples
WHERE high
GROUP BY application_id, executor_id, stretch

WITH attempts AS (
    SELECT log_id, stage_id, stage_attempt, submitted_ms, completed_ms, app_id
    FROM stage_events LEFT JOIN app_configs USING (log_id)
    WHERE done AND stage_id + stage_attempt + submitted_ms + completed_ms IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY log_id, stage_id, stage_attempt)
)
SELECT log_id, stage_id, stage_attempt, count(value) AS readings, count(DISTINCT executor_id) AS executors,
       max(value) AS peak_heap, avg(value) AS mean_heap
FROM attempts
LEFT JOIN numeric_gauges
    ON application_id = app_id AND executor_id != 'driver' AND metric = 'jvm.heap.used'
   AND ms BETWEEN submitted_ms AND completed_ms
GROUP BY ALL

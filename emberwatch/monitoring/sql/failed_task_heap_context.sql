WITH failures AS (
    SELECT log_id, seq, executor_id, end_reason, app_id, coalesce(nullif(finish_ms, 0), epoch_ms(ingest_ts)) AS t
    FROM task_events LEFT JOIN app_configs USING (log_id)
    WHERE failed
)
SELECT log_id, seq, f.executor_id, end_reason, epoch_ms(t) AS failed_ts, epoch_ms(max(ms)) AS reading_ts,
       arg_max(value, ms) AS heap_used
FROM failures f
LEFT JOIN numeric_gauges g
    ON application_id = app_id AND g.executor_id = f.executor_id AND metric = 'jvm.heap.used' AND ms BETWEEN t - 60000 AND t
GROUP BY ALL

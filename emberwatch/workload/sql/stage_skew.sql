SELECT log_id, stage_id, stage_attempt, n AS tasks, times[n // 2 + 1] AS median_ms, times[n * 95 // 100 + 1] AS p95_ms,
       times[n] AS max_ms, sizes[n // 2 + 1] AS median_bytes, sizes[n] AS max_bytes,
       max_ms / nullif(median_ms, 0) AS time_skew, max_bytes / nullif(median_bytes, 0) AS data_skew
FROM (
    SELECT log_id, stage_id, stage_attempt, count(*) AS n, list(duration_ms ORDER BY duration_ms) AS times,
           list(task_bytes ORDER BY task_bytes) AS sizes
    FROM timed_tasks
    WHERE end_reason = 'Success' AND stage_id IS NOT NULL AND stage_attempt IS NOT NULL
    GROUP BY ALL
)

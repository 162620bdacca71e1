WITH attempts AS (
    SELECT log_id, stage_id, stage_attempt, stage_name,
           CASE WHEN NOT done THEN 'running' WHEN failure_reason IS NULL THEN 'complete' ELSE 'failed' END AS stage_state,
           epoch_ms(submitted_ms) AS submitted_ts, epoch_ms(completed_ms) AS completed_ts
    FROM stage_events
    WHERE stage_id IS NOT NULL AND stage_attempt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id, stage_id, stage_attempt ORDER BY done DESC, seq DESC) = 1
), totals AS (
    SELECT log_id, stage_id, stage_attempt, count(*) AS task_ends, count(*) FILTER (WHERE failed) AS failed_tasks,
           sum(run_ms) AS run_ms, sum(gc_ms) AS gc_ms, sum(input_bytes) AS input_bytes,
           sum(shuffle_read_bytes) AS shuffle_read_bytes, sum(shuffle_write_bytes) AS shuffle_write_bytes,
           sum((j ->> '/Task Metrics/Output Metrics/Bytes Written')::BIGINT) AS output_bytes,
           sum((j ->> '/Task Metrics/Disk Bytes Spilled')::BIGINT) AS spilled_bytes
    FROM ended_tasks
    GROUP BY ALL
)
SELECT attempts.*, ifnull(COLUMNS(totals.* EXCLUDE (log_id, stage_id, stage_attempt)), 0)::BIGINT
FROM attempts LEFT JOIN totals USING (log_id, stage_id, stage_attempt)

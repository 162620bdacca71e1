SELECT log_id, seq, stage_id, stage_attempt, task_id, host_name, duration_ms, median_ms,
       2 * task_bytes > 3 * median_bytes AS data_bound
FROM timed_tasks JOIN stage_skew USING (log_id, stage_id, stage_attempt)
WHERE end_reason = 'Success' AND 2 * duration_ms > 3 * median_ms

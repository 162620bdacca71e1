SELECT log_id, stage_id, stage_attempt, ln(1 + greatest(avg(run_ms), 0)) AS run_feature,
       ln(1 + greatest(avg(gc_ms), 0)) AS gc_feature, ln(1 + greatest(avg(input_bytes), 0)) AS input_feature,
       ln(1 + greatest(avg(shuffle_write_bytes), 0)) AS shuffle_feature
FROM ended_tasks
WHERE end_reason = 'Success' AND stage_id IS NOT NULL AND stage_attempt IS NOT NULL
GROUP BY ALL

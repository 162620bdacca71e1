SELECT log_id, task_id, arg_max(stage_id, seq) AS stage_id, arg_max(stage_attempt, seq) AS stage_attempt,
       arg_max(attempt_no, seq) AS attempt_no, arg_max(executor_id, seq) AS executor_id,
       arg_max(host_name, seq) AS host_name, arg_max(locality, seq) AS locality,
       epoch_ms(arg_max(nullif(launch_ms, 0), seq)) AS launch_ts,
       epoch_ms(arg_max(nullif(fetch_ms, 0), seq)) AS getting_result_ts,
       epoch_ms(arg_max(nullif(finish_ms, 0), seq)) AS finish_ts, arg_max(end_reason, seq) AS end_reason,
       arg_max((j ->> '/Task Metrics/Executor Run Time')::BIGINT, seq) AS run_ms,
       epoch_ms(finish_ts) - epoch_ms(launch_ts) AS duration_ms,
       bool_or(event_class = 'TaskStart') AS has_start, bool_or(event_class = 'TaskEnd') AS has_end
FROM task_events
WHERE task_id IS NOT NULL
GROUP BY log_id, task_id

WITH removals AS (
    SELECT log_id, executor_id, removed_ts, removed_reason, epoch_ms(removed_ts) AS removed_ms
    FROM executor_lifetimes
    WHERE removed_ts IS NOT NULL
), starts AS (
    SELECT * FROM task_events
    WHERE event_class = 'TaskStart' AND task_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY log_id, task_id)
), interrupted AS (
    SELECT s.log_id, s.executor_id, count(*) AS tasks, sum(removed_ms - s.launch_ms) AS lost,
           list_distinct(list(s.stage_id)) AS stages
    FROM starts s JOIN removals r ON r.log_id = s.log_id AND r.executor_id = s.executor_id
    WHERE s.launch_ms BETWEEN 1 AND removed_ms AND NOT EXISTS (
        SELECT 1 FROM task_events e
        WHERE e.event_class = 'TaskEnd' AND e.log_id = s.log_id AND e.task_id = s.task_id
          AND e.finish_ms > 0 AND e.finish_ms < removed_ms)
    GROUP BY ALL
)
SELECT log_id, executor_id, removed_ts, removed_reason, coalesce(tasks, 0) AS interrupted_tasks,
       coalesce(lost, 0)::BIGINT AS lost_ms, coalesce(len(stages), 0) AS stages_hit,
       (SELECT count(DISTINCT j ->> 'Job ID') FROM scheduler_events e
        WHERE e.log_id = r.log_id AND event_class = 'JobStart'
          AND list_has_any(json_extract(j, '/Stage IDs')::BIGINT[], stages)) AS jobs_hit
FROM removals r LEFT JOIN interrupted USING (log_id, executor_id)

WITH shared AS (
    SELECT *, (SELECT sum(least(t.finish_ms, o.finish_ms) - greatest(t.launch_ms, o.launch_ms)) FROM timed_tasks o
               WHERE o.host_name = t.host_name AND o.log_id != t.log_id
                 AND o.launch_ms < t.finish_ms AND t.launch_ms < o.finish_ms) AS overlap
    FROM timed_tasks t
    WHERE host_name IS NOT NULL AND duration_ms > 0
)
SELECT log_id, host_name, count(*) AS tasks, sum(duration_ms)::BIGINT AS task_ms,
       coalesce(sum(overlap), 0)::BIGINT AS overlap_ms, overlap_ms / task_ms AS mean_foreign_tasks
FROM shared
GROUP BY log_id, host_name

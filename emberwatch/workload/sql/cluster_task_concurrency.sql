-- A minute's peak is reached at its start or at some launch within it.
WITH pieces AS (
    SELECT log_id, seq, launch_ms, finish_ms,
           unnest(generate_series(launch_ms // 60000, (finish_ms - 1) // 60000)) * 60000 AS minute_ms
    FROM timed_tasks
    WHERE duration_ms > 0
), counted AS (
    SELECT *, (SELECT count(*) FROM pieces o
               WHERE o.minute_ms = p.minute_ms AND o.launch_ms <= greatest(p.launch_ms, p.minute_ms)
                 AND o.finish_ms > greatest(p.launch_ms, p.minute_ms)) AS level
    FROM pieces p
)
SELECT epoch_ms(minute_ms) AS minute_start, max(level) AS peak_tasks,
       sum(least(finish_ms, minute_ms + 60000) - greatest(launch_ms, minute_ms)) / 60000 AS mean_tasks,
       count(DISTINCT log_id) AS logs
FROM counted
GROUP BY minute_ms

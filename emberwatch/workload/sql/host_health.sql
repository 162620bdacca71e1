WITH placed AS (
    SELECT * FROM timed_tasks WHERE host_name IS NOT NULL AND stage_id IS NOT NULL AND stage_attempt IS NOT NULL
), compared AS (
    SELECT *, if(end_reason = 'Success', duration_ms, NULL) / nullif((
               SELECT avg(p.duration_ms) FROM placed p
               WHERE p.log_id = t.log_id AND p.stage_id = t.stage_id AND p.stage_attempt = t.stage_attempt
                 AND p.host_name != t.host_name AND p.end_reason = 'Success'), 0) AS ratio
    FROM placed t
)
SELECT host_name, epoch_ms(finish_ms)::DATE AS finish_day, count(*) AS tasks,
       count(*) FILTER (WHERE failed) AS failed_tasks, avg(failed::INT) AS failure_rate,
       count(ratio) AS compared_tasks, avg(ratio) AS slowdown
FROM compared
GROUP BY ALL

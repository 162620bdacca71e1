SELECT log_id, sum(duration_ms)::BIGINT AS task_ms, sum(if(failed, duration_ms, 0))::BIGINT AS failed_ms,
       sum(if(killed AND NOT failed, duration_ms, 0))::BIGINT AS killed_ms,
       (failed_ms + killed_ms) / nullif(task_ms, 0) AS waste_share,
       count(*) FILTER (WHERE attempt_no > 0 AND NOT speculative) AS retries,
       count(*) FILTER (WHERE speculative) AS speculative_tasks,
       count(*) FILTER (WHERE speculative AND end_reason = 'Success') AS speculative_wins
FROM timed_tasks
GROUP BY log_id

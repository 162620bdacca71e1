WITH counts AS (
    SELECT log_id, count(DISTINCT j ->> 'Job ID') FILTER (WHERE event_class = 'JobStart') AS jobs,
           count(DISTINCT j ->> 'Job ID')
               FILTER (WHERE event_class = 'JobEnd' AND (j ->> '/Job Result/Result') = 'JobFailed') AS failed_jobs,
           count(*) FILTER (WHERE event_class = 'TaskEnd') AS task_ends,
           count(*) FILTER (WHERE event_class = 'TaskEnd' AND (j ->> '/Task Info/Failed') = 'true') AS failed_tasks,
           count(DISTINCT j ->> 'Executor ID') FILTER (WHERE event_class = 'ExecutorAdded') AS executors
    FROM parsed_lines
    WHERE event_class IS NOT NULL
    GROUP BY log_id
)
SELECT log_id, coalesce(started ->> 'App ID', app_id) AS application_id,
       coalesce(started ->> 'App Name', app_name) AS application_name, started ->> 'User' AS user_name,
       epoch_ms(start_ms) AS start_ts, epoch_ms(end_ms) AS end_ts, end_ms - start_ms AS duration_ms,
       ended IS NOT NULL AS finished, jobs, failed_jobs, task_ends, failed_tasks, executors
FROM counts LEFT JOIN application_bounds USING (log_id) LEFT JOIN app_configs USING (log_id)

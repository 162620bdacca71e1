WITH logged AS (
    SELECT app_id AS application_id, executor_id,
           count(*) FILTER (WHERE event_class = 'TaskEnd'
                              AND (j ->> '/Task End Reason/Reason') IS DISTINCT FROM 'Resubmitted') AS ends
    FROM scheduler_events JOIN app_configs USING (log_id)
    WHERE event_class IN ('ExecutorAdded', 'TaskEnd')
    GROUP BY ALL
), reporting AS (
    SELECT DISTINCT application_id, executor_id, true AS reports FROM labelled_readings
), counted AS (
    SELECT application_id, executor_id, arg_max(value, ms) AS reported_tasks
    FROM numeric_gauges
    WHERE metric = 'executor.threadpool.completeTasks'
    GROUP BY ALL
)
SELECT application_id, executor_id, ends IS NOT NULL AS in_events, reports IS NOT NULL AS in_metrics,
       coalesce(ends, 0) AS task_ends, reported_tasks, task_ends - reported_tasks AS difference
FROM logged FULL JOIN reporting USING (application_id, executor_id) LEFT JOIN counted USING (application_id, executor_id)
WHERE executor_id != 'driver'

-- Cuts each lifetime at every launch and finish, and looks at how many tasks run in each piece.
WITH lives AS (
    SELECT log_id, executor_id, cores, lifetime_ms, epoch_ms(added_ts) AS born, born + lifetime_ms AS gone
    FROM executor_lifetimes
    WHERE lifetime_ms > 0
), marks AS (
    SELECT log_id, executor_id, least(greatest(unnest([launch_ms, finish_ms]), born), gone) AS ms, unnest([1, -1]) AS change
    FROM timed_tasks JOIN lives USING (log_id, executor_id)
    WHERE greatest(launch_ms, born) < least(finish_ms, gone)
    UNION ALL
    SELECT log_id, executor_id, unnest([born, gone]), 0 FROM lives
), pieces AS (
    SELECT log_id, executor_id, lead(ms) OVER life - ms AS length, sum(sum(change)) OVER life AS tasks
    FROM marks
    GROUP BY log_id, executor_id, ms
    WINDOW life AS (PARTITION BY log_id, executor_id ORDER BY ms)
)
SELECT log_id, executor_id, lifetime_ms, sum(length * tasks)::BIGINT AS task_ms,
       sum(if(tasks > 0, length, 0))::BIGINT AS busy_ms, max(if(tasks = 0, length, 0)) AS longest_idle_ms,
       if(cores > 0, task_ms / (cores * lifetime_ms), NULL) AS utilization
FROM pieces JOIN lives USING (log_id, executor_id)
GROUP BY log_id, executor_id, lifetime_ms, cores

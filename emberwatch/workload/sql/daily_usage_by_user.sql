WITH days AS (
    SELECT *, unnest(generate_series(born // 86400000, (gone - 1) // 86400000)) * 86400000 AS midnight
    FROM (SELECT log_id, cores, epoch_ms(added_ts) AS born, born + lifetime_ms AS gone FROM executor_lifetimes)
    WHERE gone > born AND cores > 0
), charged AS (
    SELECT coalesce(started ->> 'User', '') AS user_name, epoch_ms(midnight)::DATE AS usage_day,
           sum(cores * (least(gone, midnight + 86400000) - greatest(born, midnight)))::BIGINT AS core_ms,
           count(*) AS executors, count(DISTINCT log_id) AS logs
    FROM days JOIN application_bounds USING (log_id)
    GROUP BY ALL
)
SELECT *, core_ms / sum(core_ms) OVER (PARTITION BY usage_day) AS day_share FROM charged

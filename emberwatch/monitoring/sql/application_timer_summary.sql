WITH latest AS (
    SELECT *, date_trunc('minute', epoch_ms(ms)) AS minute_start
    FROM labelled_readings
    WHERE kind = 'timer' AND is_full AND total IS NOT NULL AND NOT (isnan(m1_rate) OR isnan(mean_value) OR isnan(p99))
    QUALIFY row_number() OVER (PARTITION BY metric_name, minute_start ORDER BY ms DESC, reading_id DESC) = 1
)
SELECT application_id, metric, minute_start, count(*) AS processes, sum(total)::BIGINT AS total, sum(m1_rate) AS m1_rate,
       sum(total * mean_value) / nullif(sum(total), 0) / 1e6 AS mean_ms, max(p99) / 1e6 AS worst_p99_ms,
       first(executor_id ORDER BY p99 DESC, executor_id) AS worst_executor_id
FROM latest
GROUP BY ALL

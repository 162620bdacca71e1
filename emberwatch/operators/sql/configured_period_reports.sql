WITH periods AS (
    SELECT app_id,
           if(regexp_full_match(coalesce(sink_period, '10'), '[0-9]{1,9}'), try_cast(coalesce(sink_period, '10') AS BIGINT), 0)
           * CASE lower(coalesce(sink_unit, 'seconds')) WHEN 'milliseconds' THEN 1 WHEN 'seconds' THEN 1000
                  WHEN 'minutes' THEN 60000 WHEN 'hours' THEN 3600000 WHEN 'days' THEN 86400000 ELSE 0 END AS configured
    FROM app_configs
    QUALIFY log_id = max(log_id) OVER (PARTITION BY app_id)
), used AS (
    SELECT *, coalesce(configured, 10000) AS period_ms
    FROM usable_updates LEFT JOIN periods ON app_id = split_part(metric_name, '.', 1)
    WHERE kind IN ('gauge', 'counter') AND period_ms BETWEEN 1000 AND 86400000
), spans AS (
    SELECT metric_name, kind, period_ms, floor(min(ms) / period_ms)::BIGINT AS low,
           floor(max(max(ms)) OVER (PARTITION BY process) / period_ms)::BIGINT AS high
    FROM used
    GROUP BY metric_name, kind, period_ms, process
), due AS (
    SELECT metric_name, kind, unnest(generate_series(low + 1, high + 1)) * period_ms AS t FROM spans
)
SELECT metric_name, kind, epoch_ms(t) AS report_ts, period_ms,
       last(value_json ORDER BY ms, update_id) FILTER (WHERE kind = 'gauge') AS value_json, sum(step)::BIGINT AS total
FROM due JOIN used USING (metric_name, kind)
WHERE ms < t
GROUP BY metric_name, kind, t, period_ms

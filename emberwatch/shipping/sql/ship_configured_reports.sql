WITH sinks AS (
    SELECT app_id, 'http://' || sink_host || ':' || sink_port || '/' || coalesce(sink_index, 'spark') || '/' AS index_url,
           if(regexp_full_match(coalesce(sink_period, '10'), '[0-9]{1,9}'), try_cast(coalesce(sink_period, '10') AS BIGINT), 0)
           * CASE lower(coalesce(sink_unit, 'seconds')) WHEN 'milliseconds' THEN 1 WHEN 'seconds' THEN 1000
                  WHEN 'minutes' THEN 60000 WHEN 'hours' THEN 3600000 WHEN 'days' THEN 86400000 ELSE 0 END AS period_ms
    FROM app_configs
    QUALIFY log_id = max(log_id) OVER (PARTITION BY app_id)
), used AS (
    SELECT * FROM usable_updates JOIN sinks ON app_id = split_part(metric_name, '.', 1)
    WHERE index_url IS NOT NULL AND period_ms BETWEEN 1000 AND 86400000
), spans AS (
    SELECT metric_name, kind, period_ms, floor(min(ms) / period_ms)::BIGINT AS low,
           floor(max(max(ms)) OVER (PARTITION BY process) / period_ms)::BIGINT AS high
    FROM used
    GROUP BY metric_name, kind, period_ms, process
), due AS (
    SELECT metric_name, kind, unnest(generate_series(low + 1, high + 1)) * period_ms AS t FROM spans
), reports AS (
    SELECT metric_name, kind, t, index_url, sum(step)::BIGINT AS total,
           last(value_json ORDER BY ms, update_id) FILTER (WHERE kind = 'gauge') AS value_json,
           list_sort(list(amount) FILTER (WHERE ms >= t - 300000)) AS recent
    FROM due JOIN used USING (metric_name, kind)
    WHERE ms < t
    GROUP BY metric_name, kind, t, index_url
)
SELECT metric_name, kind, epoch_ms(t) AS report_ts, index_url,
       coalesce(head_status = 200 OR (head_status IS NOT NULL AND put_status = 200), false) AS delivered, value_json, total,
       if(kind IN ('histogram', 'timer'), coalesce(recent[len(recent) // 2 + 1], 0)::DOUBLE, NULL) AS p50
FROM reports LEFT JOIN index_targets USING (index_url)

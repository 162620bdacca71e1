-- The distinct readings with the parts of their name and their document key.
SELECT *, epoch_ms(ts) AS ms, len(string_split(metric_name, '.')) > 2 AS is_full,
       if(is_full, split_part(metric_name, '.', 1), NULL) AS application_id,
       if(is_full, split_part(metric_name, '.', 2), NULL) AS executor_id,
       regexp_replace(metric_name, '^[^.]*\.[^.]*\.', '') AS metric,
       metric IN ('timestamp', 'hostName', 'applicationName', 'applicationId', 'executorId') AS envelope_clash,
       if(envelope_clash, 'metric_', '') || replace(metric, '.', '_') AS metric_key,
       strftime(epoch_ms(ms), '%Y-%m-%dT%H:%M:%S.%g+0000') AS timestamp_text
FROM (SELECT DISTINCT * FROM snapshots)

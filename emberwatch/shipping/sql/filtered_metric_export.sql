SELECT reading_id, metric_key, '{"@' || document[3:] AS document
FROM rendered_readings
WHERE legacy AND is_full AND kind IN ('gauge', 'counter')
  AND (metric LIKE 'jvm.%' OR metric LIKE 'executor.%') AND metric NOT LIKE 'executor.threadpool.%'

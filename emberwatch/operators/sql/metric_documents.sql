SELECT reading_id, application_id, executor_id, host_name, ts, kind, metric_key, document
FROM rendered_readings
WHERE legacy

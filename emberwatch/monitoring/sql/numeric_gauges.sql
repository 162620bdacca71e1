-- Fully named gauge readings that are JSON numbers; of those at one time, the one with the highest id.
SELECT metric_name, application_id, executor_id, metric, ms, try_cast(value_json AS DOUBLE) AS value
FROM labelled_readings
WHERE kind = 'gauge' AND is_full AND json_type(value_json) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY metric_name, ms)

-- Each reading's document in both formats.
SELECT *, concat('{"timestamp":"', timestamp_text, '","hostName":', coalesce(to_json(host_name)::VARCHAR, 'null'),
                 ',"applicationName":', to_json(coalesce(application_name, '')),
                 ',"applicationId":', coalesce(to_json(application_id)::VARCHAR, 'null'),
                 ',"executorId":', coalesce(to_json(executor_id)::VARCHAR, 'null'),
                 ',', to_json(metric_key), ':', payload, '}') AS document
FROM labelled_readings JOIN metric_payloads USING (reading_id)

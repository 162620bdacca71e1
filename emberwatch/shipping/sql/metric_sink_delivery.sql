WITH sinks AS (
    SELECT app_id AS application_id, index_url
    FROM app_configs JOIN sink_settings_validation USING (log_id)
    QUALIFY log_id = max(log_id) OVER (PARTITION BY app_id)
), routed AS (
    SELECT index_url, count(DISTINCT application_id) AS applications, count(*) AS documents
    FROM labelled_readings LEFT JOIN sinks USING (application_id)
    GROUP BY index_url
)
SELECT index_url,
       CASE WHEN index_url IS NULL THEN 'unconfigured' WHEN head_status = 200 THEN 'exists'
            WHEN head_status IS NOT NULL AND put_status = 200 THEN 'created' ELSE 'failed' END AS outcome,
       applications, if(outcome IN ('exists', 'created'), documents, 0) AS delivered, documents - delivered AS withheld
FROM routed LEFT JOIN index_targets USING (index_url)

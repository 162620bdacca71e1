WITH routed AS (
    SELECT concat('http://', coalesce(event_host, 'localhost'), ':', coalesce(event_port, '9200'), '/',
                  coalesce(event_index, 'spark'), '/') AS index_url,
           count(DISTINCT log_id) AS logs, count(*) AS documents
    FROM scheduler_events LEFT JOIN app_configs USING (log_id)
    GROUP BY index_url
)
SELECT index_url,
       CASE WHEN head_status = 200 THEN 'exists'
            WHEN head_status IS NOT NULL AND put_status = 200 THEN 'created' ELSE 'failed' END AS outcome,
       logs, if(outcome = 'failed', 0, documents) AS delivered, documents - delivered AS withheld
FROM routed LEFT JOIN index_targets USING (index_url)

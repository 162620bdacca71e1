SELECT log_id, seq, event_class,
       coalesce(last_value(if(event_class = 'ApplicationStart', j ->> 'App ID', NULL) IGNORE NULLS) OVER so_far,
                app_id, '') AS application_id,
       coalesce(last_value(if(event_class = 'ApplicationStart', j ->> 'App Name', NULL) IGNORE NULLS) OVER so_far,
                app_name, '') AS application_name
FROM scheduler_events LEFT JOIN app_configs USING (log_id)
WINDOW so_far AS (PARTITION BY log_id ORDER BY seq)

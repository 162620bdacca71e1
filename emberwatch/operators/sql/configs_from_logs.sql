WITH told AS (
    SELECT log_id, seq, if(event_class = 'EnvironmentUpdate', j -> 'Spark Properties', NULL) AS properties,
           if(event_class = 'ApplicationStart', j, NULL) AS start,
           if(event_class = 'BlockManagerAdded' AND (j ->> '/Block Manager ID/Executor ID') = 'driver', j, NULL) AS manager
    FROM parsed_lines
)
SELECT log_id,
       coalesce(arg_min(properties ->> '/spark.app.id', seq), arg_min(start ->> 'App ID', seq), log_id) AS app_id,
       coalesce(arg_min(properties ->> '/spark.app.name', seq), arg_min(start ->> 'App Name', seq)) AS app_name,
       coalesce(arg_min(properties ->> '/spark.driver.host', seq), arg_min(manager ->> '/Block Manager ID/Host', seq), '')
           AS driver_host
FROM told
GROUP BY log_id

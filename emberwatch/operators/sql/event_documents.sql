WITH labelled AS (
    SELECT log_id, seq,
           if(event_class = 'StageCompleted', 'stageComleted', lower(event_class[1]) || event_class[2:]) AS event_key,
           event_ts, application_id, application_name,
           coalesce(if(regexp_matches(event_class, '^(Application|Job|Stage)'), driver_host, host_name), '') AS host_name,
           coalesce(if(regexp_matches(event_class, '^(Application|Job|Stage)'), 'driver', executor_id), '') AS executor_id,
           payload
    FROM scheduler_events
    JOIN attach_application USING (log_id, seq, event_class)
    JOIN strip_properties USING (log_id, seq, event_class)
    LEFT JOIN app_configs USING (log_id)
)
SELECT * EXCLUDE (payload),
       concat('{"timestamp":"', strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%g+0000'),
              '","applicationName":', to_json(application_name), ',"applicationId":', to_json(application_id),
              ',"hostName":', to_json(host_name), ',"executorId":', to_json(executor_id),
              ',"', event_key, '":', payload, '}') AS document
FROM labelled

-- The stages that a log's jobs list, with the parents that each listing claims.
SELECT log_id, (info ->> 'Stage ID')::BIGINT AS stage_id, json_extract(info, '/Parent IDs')::BIGINT[] AS parents
FROM (SELECT log_id, unnest(json_extract(j, '$."Stage Infos"[*]')) AS info
      FROM scheduler_events WHERE event_class = 'JobStart')
WHERE stage_id IS NOT NULL

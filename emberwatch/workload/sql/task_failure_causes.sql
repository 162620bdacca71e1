SELECT coalesce(end_reason, '') AS reason, coalesce(j ->> '/Task End Reason/Class Name', '') AS class_name,
       regexp_replace(split_part(coalesce(j ->> '/Task End Reason/Description', ''), chr(10), 1), '[0-9]+', '#', 'g')
           AS message_pattern,
       count(*) AS failures, count(DISTINCT log_id) AS logs, count(DISTINCT host_name) AS hosts,
       min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts
FROM task_events
WHERE failed
GROUP BY ALL

-- Each log's first application start and last application end.
SELECT log_id, arg_min(j, seq) FILTER (WHERE event_class = 'ApplicationStart') AS started,
       arg_max(j, seq) FILTER (WHERE event_class = 'ApplicationEnd') AS ended,
       (started ->> 'Timestamp')::BIGINT AS start_ms, (ended ->> 'Timestamp')::BIGINT AS end_ms
FROM scheduler_events
GROUP BY log_id

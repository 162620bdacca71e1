-- What is delivered to a present-day index. Ids and requests are free within their rules, and left out.
SELECT concat('event:', log_id, ':', seq) AS origin, replace(event_key, 'Comleted', 'Completed') AS payload_key,
       strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%g+0000') AS timestamp_text, application_id, NULL::DOUBLE AS payload_max
FROM event_documents
UNION ALL
SELECT concat('metric:', reading_id), metric_key, timestamp_text, application_id,
       CASE kind WHEN 'timer' THEN max_value / 1e6 WHEN 'histogram' THEN max_value END
FROM labelled_readings

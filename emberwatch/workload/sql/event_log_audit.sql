WITH checked AS (
    SELECT p.log_id, p.event_class, s.seq IS NOT NULL AS is_reported, own_ms, s.j ->> '/Task Info/Task ID' AS task,
           max(own_ms) OVER (PARTITION BY p.log_id ORDER BY p.seq) AS latest_ms
    FROM parsed_lines p LEFT JOIN scheduler_events s ON s.log_id = p.log_id AND s.seq = p.seq
)
SELECT log_id, delivered_rows, delivered_rows - count(*) AS repeats,
       count(*) FILTER (WHERE event_class IS NULL) AS unreadable, count(*) FILTER (WHERE is_reported) AS reported,
       count(event_class) FILTER (WHERE NOT is_reported) AS ignored,
       count(*) FILTER (WHERE is_reported AND coalesce(own_ms, 0) = 0) AS untimed,
       count(*) FILTER (WHERE own_ms != 0 AND own_ms < latest_ms) AS out_of_order,
       count(DISTINCT task) FILTER (WHERE event_class IN ('TaskStart', 'TaskEnd'))
           - count(DISTINCT task) FILTER (WHERE event_class = 'TaskEnd') AS tasks_without_end,
       count(DISTINCT task) FILTER (WHERE event_class IN ('TaskStart', 'TaskEnd'))
           - count(DISTINCT task) FILTER (WHERE event_class = 'TaskStart') AS tasks_without_start
FROM checked JOIN (SELECT log_id, count(*) AS delivered_rows FROM event_lines GROUP BY log_id) USING (log_id)
GROUP BY log_id, delivered_rows

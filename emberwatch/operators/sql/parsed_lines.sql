-- The distinct lines. Those that are events have a class and their JSON in j.
SELECT *, regexp_replace(j ->> 'Event', '^SparkListener', '') AS event_class
FROM (
    SELECT *, CASE WHEN json_valid(line_text) THEN
                  CASE WHEN json_type(line_text, '$.Event') = 'VARCHAR' THEN line_text::JSON END END AS j
    FROM (SELECT DISTINCT * FROM event_lines)
)

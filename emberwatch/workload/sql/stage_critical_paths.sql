-- Grows chains one stage at a time, keeping the slowest chain of each length.
WITH RECURSIVE stages AS MATERIALIZED (
    SELECT log_id, stage_id, coalesce(sum(greatest(completed_ms - submitted_ms, 0)) FILTER (WHERE done), 0)::BIGINT AS stage_ms
    FROM (SELECT DISTINCT log_id, stage_id FROM listed_stages) LEFT JOIN stage_events USING (log_id, stage_id)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT * FROM stage_links JOIN stages USING (log_id, stage_id)
), chains AS (
    SELECT log_id, stage_id, stage_ms AS path_ms, 0 AS depth FROM stages
    UNION ALL
    SELECT l.log_id, l.stage_id, max(path_ms + stage_ms), max(depth) + 1
    FROM chains c JOIN links l ON l.log_id = c.log_id AND l.parent_id = c.stage_id
    GROUP BY l.log_id, l.stage_id
), best AS (
    SELECT log_id, stage_id, max(path_ms) AS path_ms, max(depth) AS depth FROM chains GROUP BY ALL
), critical AS (
    SELECT l.log_id, l.stage_id, first(parent_id ORDER BY path_ms DESC, parent_id) AS critical_parent
    FROM links l JOIN best b ON b.log_id = l.log_id AND b.stage_id = l.parent_id
    GROUP BY ALL
)
SELECT log_id, stage_id, stage_ms, path_ms, critical_parent, depth
FROM stages JOIN best USING (log_id, stage_id) LEFT JOIN critical USING (log_id, stage_id)

WITH RECURSIVE outcomes AS MATERIALIZED (
    SELECT log_id, stage_id, bool_or(done AND failure_reason IS NOT NULL) AS has_failed,
           coalesce(bool_or(done AND failure_reason IS NULL), false) AS completed
    FROM listed_stages LEFT JOIN stage_events USING (log_id, stage_id)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT * FROM stage_links
), reach AS (
    SELECT log_id, stage_id AS failed_stage_id, stage_id, 0 AS hops FROM outcomes WHERE has_failed
    UNION
    SELECT r.log_id, failed_stage_id, l.stage_id, hops + 1
    FROM reach r JOIN links l ON l.log_id = r.log_id AND l.parent_id = r.stage_id
)
SELECT log_id, failed_stage_id, stage_id, min(hops) AS hops, completed
FROM reach JOIN outcomes USING (log_id, stage_id)
GROUP BY ALL

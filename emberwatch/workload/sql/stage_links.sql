-- Each stage with its parents: listed stages of the same log with a lower id.
SELECT DISTINCT c.log_id, c.stage_id, parent_id
FROM (SELECT log_id, stage_id, unnest(parents) AS parent_id FROM listed_stages) c
JOIN listed_stages p ON p.log_id = c.log_id AND p.stage_id = parent_id
WHERE parent_id < c.stage_id

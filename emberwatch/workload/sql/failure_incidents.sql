-- Links failures pair by pair and follows the links from every failure.
WITH RECURSIVE failures AS MATERIALIZED (
    SELECT log_id, seq, stage_id, stage_attempt, host_name, finish_ms,
           row_number() OVER (ORDER BY finish_ms, log_id, seq) AS id
    FROM task_events
    WHERE failed AND finish_ms > 0
), links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM failures a JOIN failures b USING (log_id, stage_id, stage_attempt)
    UNION
    SELECT a.id, b.id FROM failures a JOIN failures b USING (host_name) WHERE abs(a.finish_ms - b.finish_ms) <= 60000
), reach AS (
    SELECT id AS origin, id FROM failures
    UNION
    SELECT origin, b FROM reach JOIN links ON a = id WHERE b > origin
), members AS (
    SELECT id, min(origin) AS first_id FROM reach GROUP BY id
)
SELECT f.log_id, f.seq, i.log_id AS incident_log_id, i.seq AS incident_seq,
       count(*) OVER (PARTITION BY first_id) AS incident_failures,
       count(DISTINCT f.log_id) OVER (PARTITION BY first_id) AS incident_logs
FROM failures f JOIN members USING (id) JOIN failures i ON i.id = first_id

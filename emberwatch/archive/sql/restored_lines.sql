-- The lines of the restored logs, without their text, which DuckDB would spell anew.
WITH members AS (
    SELECT doc_id, stored_ts, j ->> 'applicationId' AS application_id, unnest(json_extract(j, '$.*')) AS e
    FROM readable_documents
    WHERE doc_type = 'spark_event' AND json_type(j, '$.applicationId') = 'VARCHAR' AND application_id != ''
), found AS (
    SELECT *, regexp_replace(e ->> 'Event', '^SparkListener', '') AS event_class
    FROM members
    WHERE regexp_full_match(event_class, '(Application|Job|Task)(Start|End)|Stage(Submitted|Completed)'
                                         || '|TaskGettingResult|(Executor|BlockManager)(Added|Removed)')
    QUALIFY count(*) OVER (PARTITION BY doc_id) = 1
), distinct_events AS (
    SELECT *, count(*) OVER same AS copies,
           (e ->> CASE event_class WHEN 'JobStart' THEN '/Submission Time' WHEN 'JobEnd' THEN '/Completion Time'
                       WHEN 'StageSubmitted' THEN '/Stage Info/Submission Time'
                       WHEN 'StageCompleted' THEN '/Stage Info/Completion Time'
                       WHEN 'TaskStart' THEN '/Task Info/Launch Time' WHEN 'TaskEnd' THEN '/Task Info/Finish Time'
                       WHEN 'TaskGettingResult' THEN '/Task Info/Getting Result Time'
                       ELSE '/Timestamp' END)::BIGINT AS own_ms
    FROM found
    WINDOW same AS (PARTITION BY application_id, e::VARCHAR)
    QUALIFY row_number() OVER (same ORDER BY stored_ts, doc_id) = 1
), timed AS (
    SELECT *, coalesce(epoch_ms(last_value(if(own_ms > 0, own_ms, NULL) IGNORE NULLS)
                                OVER (PARTITION BY application_id ORDER BY stored_ts, doc_id)), stored_ts) AS event_ts
    FROM distinct_events
)
SELECT application_id, row_number() OVER (PARTITION BY application_id ORDER BY event_ts, stored_ts, doc_id) - 1 AS line_no,
       doc_id, copies, event_class, event_ts
FROM timed

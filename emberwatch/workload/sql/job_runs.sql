WITH jobs AS (
    SELECT log_id, (j ->> 'Job ID')::BIGINT AS job_id, arg_min(j, seq) FILTER (WHERE event_class = 'JobStart') AS started,
           arg_max(j, seq) FILTER (WHERE event_class = 'JobEnd') AS ended,
           if(started IS NULL, NULL, coalesce(list_distinct(json_extract(started, '/Stage IDs')::BIGINT[]), [])) AS listed,
           (started ->> 'Submission Time')::BIGINT AS start_ms, (ended ->> 'Completion Time')::BIGINT AS end_ms
    FROM scheduler_events
    WHERE event_class LIKE 'Job%' AND job_id IS NOT NULL
    GROUP BY log_id, job_id
), submitted AS (
    SELECT log_id, list(DISTINCT stage_id) AS named FROM stage_events WHERE NOT done GROUP BY log_id
)
SELECT log_id, job_id, epoch_ms(start_ms) AS submitted_ts, epoch_ms(end_ms) AS completed_ts,
       end_ms - start_ms AS duration_ms, ended ->> '/Job Result/Result' AS job_result, len(listed) AS stages,
       len([id FOR id IN listed IF list_contains(named, id) IS NOT TRUE]) AS skipped_stages
FROM jobs LEFT JOIN submitted USING (log_id)

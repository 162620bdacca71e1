WITH changes AS (
    SELECT log_id, executor_id, arg_min(j, seq) FILTER (WHERE event_class = 'ExecutorAdded') AS added,
           arg_min(j, seq) FILTER (WHERE event_class = 'ExecutorRemoved') AS removed,
           (added ->> 'Timestamp')::BIGINT AS added_ms, (removed ->> 'Timestamp')::BIGINT AS removed_ms
    FROM scheduler_events
    WHERE event_class LIKE 'Executor%' AND own_ms IS NOT NULL AND executor_id IS NOT NULL
    GROUP BY log_id, executor_id
)
SELECT log_id, executor_id, added ->> '/Executor Info/Host' AS host_name,
       (added ->> '/Executor Info/Total Cores')::BIGINT AS cores, epoch_ms(added_ms) AS added_ts,
       epoch_ms(removed_ms) AS removed_ts, removed ->> 'Removed Reason' AS removed_reason,
       if(added IS NULL, NULL, greatest(coalesce(removed_ms, last_ms) - added_ms, 0)) AS lifetime_ms
FROM changes JOIN (SELECT log_id, epoch_ms(max(ingest_ts)) AS last_ms FROM event_lines GROUP BY log_id) USING (log_id)

SELECT application_id,
       row_number() OVER (PARTITION BY application_id ORDER BY entry_ts, log_id NULLS LAST, seq, executor_id) - 1
           AS entry_no,
       * EXCLUDE (application_id)
FROM (
    SELECT coalesce(app_id, log_id) AS application_id, event_ts AS entry_ts, event_class AS entry_kind, executor_id,
           log_id, seq, NULL::BIGINT AS readings
    FROM scheduler_events LEFT JOIN app_configs USING (log_id)
    UNION ALL
    SELECT application_id, epoch_ms(ms), 'report', executor_id, NULL, NULL, count(*)
    FROM labelled_readings
    WHERE is_full
    GROUP BY application_id, executor_id, ms
)

SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, coalesce(event_class, 'all') AS event_class,
       count(*) AS events, count(DISTINCT log_id) AS logs
FROM (
    SELECT log_id, event_class, epoch_ms(coalesce(nullif(own_ms, 0), epoch_ms(ingest_ts))) AS ts,
           unnest(['minute', 'hour', 'day']) AS grain
    FROM scheduler_events
) e
GROUP BY grain, period_start, ROLLUP (e.event_class)

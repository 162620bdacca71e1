WITH runs AS (
    SELECT log_id, started ->> 'App Name' AS application_name, epoch_ms(start_ms) AS start_ts,
           end_ms - start_ms AS duration_ms,
           list(duration_ms) OVER (PARTITION BY application_name ORDER BY start_ms, log_id
                                   ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS earlier
    FROM application_bounds
    WHERE application_name IS NOT NULL AND end_ms > start_ms
)
SELECT * EXCLUDE (earlier), coalesce(len(earlier), 0)::INT AS earlier_runs,
       list_sort(earlier)[earlier_runs // 2 + 1] AS baseline_ms, duration_ms / baseline_ms AS ratio,
       earlier_runs >= 3 AND ratio > 1.5 AS regressed
FROM runs

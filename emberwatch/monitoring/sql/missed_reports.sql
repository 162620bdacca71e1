WITH gaps AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY application_id, executor_id ORDER BY ms) AS gap_ms
    FROM (SELECT DISTINCT application_id, executor_id, ms FROM labelled_readings WHERE is_full)
    QUALIFY gap_ms IS NOT NULL
), usual AS (
    SELECT application_id, executor_id, list(gap_ms ORDER BY gap_ms)[count(*) // 2 + 1] AS usual_ms FROM gaps GROUP BY ALL
)
SELECT application_id, executor_id, epoch_ms(ms - gap_ms) AS gap_start, epoch_ms(ms) AS gap_end, gap_ms, usual_ms,
       floor(gap_ms / usual_ms + 0.5)::BIGINT - 1 AS missed
FROM gaps JOIN usual USING (application_id, executor_id)
WHERE 2 * gap_ms > 3 * usual_ms

WITH totals AS (
    SELECT metric_name, kind, ms, arg_max(total, reading_id) AS total
    FROM labelled_readings
    WHERE kind != 'gauge' AND is_full AND total IS NOT NULL
    GROUP BY ALL
)
SELECT metric_name, kind, epoch_ms(ms) AS ts, total < lag(total) OVER series AS restarted,
       if(restarted, total, total - lag(total) OVER series) AS increase, ms - lag(ms) OVER series AS elapsed_ms,
       increase::DOUBLE * 1000 / elapsed_ms AS per_second
FROM totals
WINDOW series AS (PARTITION BY metric_name, kind ORDER BY ms)
QUALIFY elapsed_ms IS NOT NULL

WITH histories AS (
    SELECT *, list(value) OVER (PARTITION BY metric_name ORDER BY ms ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS earlier
    FROM numeric_gauges
)
SELECT metric_name, epoch_ms(ms) AS ts, value AS gauge_value, list_avg(earlier) AS baseline,
       list_stddev_pop(earlier) AS deviation, (value - baseline) / deviation AS z_score
FROM histories
WHERE len(earlier) >= 5 AND list_min(earlier) < list_max(earlier) AND abs(z_score) > 4.000001

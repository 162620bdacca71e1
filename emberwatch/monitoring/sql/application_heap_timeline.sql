WITH offers AS (
    SELECT *, (ms // 10000 + unnest(generate_series(0, 6))) * 10000 AS t FROM numeric_gauges WHERE metric = 'jvm.heap.used'
), latest AS (
    SELECT application_id, executor_id, t, arg_max(value, ms) AS value
    FROM offers
    WHERE t - 60000 < ms AND ms <= t
    GROUP BY ALL
)
SELECT application_id, epoch_ms(t) AS grid_ts, count(*) AS processes, sum(value) AS heap_used, max(value) AS largest_heap
FROM latest
GROUP BY ALL

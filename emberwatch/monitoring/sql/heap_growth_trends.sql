WITH used AS (
    SELECT *, (ms - max(ms) OVER (PARTITION BY metric_name)) / 1000 AS x FROM numeric_gauges WHERE metric = 'jvm.heap.used'
), lines AS (
    SELECT application_id, executor_id, count(*) AS samples, regr_slope(value, x) AS slope,
           regr_intercept(value, x) AS fitted_heap
    FROM used
    GROUP BY ALL
), limits AS (
    SELECT application_id, executor_id, arg_max(value, ms) AS heap_limit
    FROM numeric_gauges
    WHERE metric = 'jvm.heap.max' AND value > 0
    GROUP BY ALL
)
SELECT application_id, executor_id, samples, if(abs(slope) < 0.001, 0, slope) AS bytes_per_second, fitted_heap, heap_limit,
       if(bytes_per_second > 0 AND heap_limit IS NOT NULL, greatest((heap_limit - fitted_heap) / slope, 0), NULL)
           AS seconds_to_full
FROM lines LEFT JOIN limits USING (application_id, executor_id)
WHERE samples >= 5

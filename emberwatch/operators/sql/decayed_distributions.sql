WITH seen AS (
    SELECT metric_name, kind, ms, amount, max(ms) OVER (PARTITION BY metric_name, kind) AS last_ms,
           (floor(ms / 10000)::BIGINT + unnest(generate_series(1, 30))) * 10000 AS t
    FROM usable_updates
    WHERE kind IN ('histogram', 'timer')
), weighed AS (
    SELECT *, exp(-0.015 * (t - ms) / 1000) AS w FROM seen WHERE t - 10000 <= last_ms
), placed AS (
    SELECT *, sum(w * amount) OVER report / sum(w) OVER report AS mean,
           coalesce(sum(w) OVER (report ORDER BY amount RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               / sum(w) OVER report - 1e-9 AS below
    FROM weighed
    WINDOW report AS (PARTITION BY metric_name, kind, t)
)
SELECT metric_name, kind, epoch_ms(t) AS report_ts, count(*) AS samples,
       min(amount)::DOUBLE AS min_value, max(amount)::DOUBLE AS max_value, max(mean) AS mean_value,
       if(min(amount) = max(amount), 0, sqrt(sum(w * (amount - mean) ^ 2) / sum(w))) AS stddev_value,
       max(if(below <= 0.5, amount, NULL))::DOUBLE AS p50, max(if(below <= 0.75, amount, NULL))::DOUBLE AS p75,
       max(if(below <= 0.95, amount, NULL))::DOUBLE AS p95, max(if(below <= 0.98, amount, NULL))::DOUBLE AS p98,
       max(if(below <= 0.99, amount, NULL))::DOUBLE AS p99, max(if(below <= 0.999, amount, NULL))::DOUBLE AS p999
FROM placed
GROUP BY metric_name, kind, t

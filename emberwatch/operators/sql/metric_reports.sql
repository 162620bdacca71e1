-- Every scheduled report and the one on demand, each worked out from all the updates before it.
WITH spans AS (
    SELECT metric_name, kind, min(ms) AS t0, max(max(ms)) OVER (PARTITION BY process) AS t1
    FROM usable_updates
    GROUP BY metric_name, kind, process
), due AS (
    SELECT metric_name, kind, t0, true AS scheduled,
           unnest(generate_series(floor(t0 / 10000)::BIGINT + 1, floor(t1 / 10000)::BIGINT + 1)) * 10000 AS t
    FROM spans
    UNION ALL
    SELECT metric_name, kind, t0, false, epoch_ms(TIMESTAMP '2025-03-07 00:01:07') FROM spans
), seen AS (
    SELECT d.*, ms, update_id, value_json, amount, step, (ms - t0) // 5000 AS tick, (t - t0) // 5000 - 1 - tick AS age,
           [if(age < 0, 0, step / 5 * if(tick = 0, 1, 1 - exp(-5 / tau)) * exp(-5 * age / tau))
            FOR tau IN [60, 300, 900]] AS shares
    FROM due d JOIN usable_updates u ON u.metric_name = d.metric_name AND u.kind = d.kind AND ms < t
), folded AS (
    SELECT metric_name, kind, t0, t, scheduled,
           arg_max_null(value_json, ms::HUGEINT * 18446744073709551616 + update_id) AS latest, sum(step)::BIGINT AS total,
           list_sort(list(amount) FILTER (WHERE ms >= t - 300000)) AS recent,
           sum(shares[1]) AS m1_rate, sum(shares[2]) AS m5_rate, sum(shares[3]) AS m15_rate
    FROM seen
    GROUP BY metric_name, kind, t0, t, scheduled
), described AS (
    SELECT *, len(recent) AS n, recent[1] AS min_value, recent[n] AS max_value, list_avg(recent) AS mean_value,
           list_stddev_pop(recent) AS stddev_value, recent[n * 50 // 100 + 1] AS p50, recent[n * 75 // 100 + 1] AS p75,
           recent[n * 95 // 100 + 1] AS p95, recent[n * 98 // 100 + 1] AS p98, recent[n * 99 // 100 + 1] AS p99,
           recent[n * 999 // 1000 + 1] AS p999
    FROM folded
)
SELECT scheduled, metric_name, kind, epoch_ms(t) AS report_ts, if(kind = 'gauge', latest, NULL) AS value_json, total,
       if(kind IN ('histogram', 'timer'), ifnull(COLUMNS('_value$|^p[0-9]'), 0)::DOUBLE, NULL),
       if(kind IN ('meter', 'timer'), total / ((t - t0) / 1000), NULL) AS mean_rate,
       if(kind IN ('meter', 'timer'), if(COLUMNS('_rate$') < 1e-9, 0, COLUMNS('_rate$')), NULL)
FROM described

SELECT metric_name, grain, date_trunc(grain, epoch_ms(ms))::TIMESTAMP AS period_start, count(*) AS samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ms) AS latest_value
FROM (SELECT *, unnest(['minute', 'hour']) AS grain FROM numeric_gauges)
GROUP BY ALL

SELECT metric_name, kind, report_ts, min_value, max_value, mean_value, stddev_value
FROM periodic_snapshots
WHERE kind IN ('histogram', 'timer')

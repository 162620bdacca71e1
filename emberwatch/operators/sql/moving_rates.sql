SELECT metric_name, kind, report_ts, m1_rate, m5_rate, m15_rate
FROM periodic_snapshots
WHERE kind IN ('meter', 'timer')

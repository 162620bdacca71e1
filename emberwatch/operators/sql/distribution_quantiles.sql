SELECT metric_name, kind, report_ts, p50, p75, p95, p98, p99, p999
FROM periodic_snapshots
WHERE kind IN ('histogram', 'timer')

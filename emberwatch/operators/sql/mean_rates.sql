SELECT metric_name, kind, report_ts, mean_rate FROM periodic_snapshots WHERE kind IN ('meter', 'timer')

SELECT metric_name, kind, report_ts, total FROM periodic_snapshots WHERE kind != 'gauge'

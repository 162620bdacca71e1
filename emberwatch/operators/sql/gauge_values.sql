SELECT metric_name, kind, report_ts, value_json FROM periodic_snapshots WHERE kind = 'gauge'

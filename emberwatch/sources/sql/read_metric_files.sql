SELECT * FROM read_metric_snapshots

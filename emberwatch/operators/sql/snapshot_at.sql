SELECT * EXCLUDE (scheduled) FROM metric_reports WHERE NOT scheduled

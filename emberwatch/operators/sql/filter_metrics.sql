SELECT DISTINCT * FROM snapshots
WHERE regexp_matches(regexp_replace(metric_name, '^[^.]*\.[^.]*\.', ''), '^(jvm|shuffle)\.')

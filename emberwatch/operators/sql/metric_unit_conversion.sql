SELECT DISTINCT reading_id, metric_name, kind, ts, total, COLUMNS('_rate$') * 60,
       if(kind = 'timer', COLUMNS('_value$|^p[0-9]') / 1000, NULL)
FROM snapshots
WHERE kind IN ('meter', 'timer')

SELECT metric, kind, metric_key, envelope_clash, count(DISTINCT metric) OVER (PARTITION BY metric_key) > 1 AS collides,
       count(*) AS readings, count(DISTINCT application_id) AS applications,
       count(DISTINCT application_id || '.' || executor_id) AS processes, min(ts) AS first_ts, max(ts) AS last_ts
FROM labelled_readings
GROUP BY metric, kind, metric_key, envelope_clash

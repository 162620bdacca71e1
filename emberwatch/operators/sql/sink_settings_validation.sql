WITH resolved AS (
    SELECT *, coalesce(sink_period, '10') AS period,
           CASE lower(coalesce(sink_unit, 'seconds'))
               WHEN 'nanoseconds' THEN 1e-9 WHEN 'microseconds' THEN 1e-6 WHEN 'milliseconds' THEN 1e-3
               WHEN 'seconds' THEN 1 WHEN 'minutes' THEN 60 WHEN 'hours' THEN 3600 WHEN 'days' THEN 86400 END AS unit
    FROM app_configs
)
SELECT log_id,
       CASE WHEN sink_host IS NULL THEN 'no_host' WHEN sink_port IS NULL THEN 'no_port'
            WHEN NOT regexp_full_match(period, '\+?[0-9]+') THEN 'bad_period'
            WHEN try_cast(period AS DOUBLE) NOT BETWEEN 1 AND 2147483647 THEN 'bad_period'
            WHEN unit IS NULL THEN 'bad_unit' END AS problem,
       if(problem IS NULL, concat('http://', sink_host, ':', sink_port, '/', coalesce(sink_index, 'spark'), '/'), NULL)
           AS index_url,
       if(problem IS NULL, try_cast(period AS DOUBLE) * unit, NULL) AS period_seconds
FROM resolved

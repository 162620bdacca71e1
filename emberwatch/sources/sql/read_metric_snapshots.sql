WITH files AS (
    SELECT file_path, string_split_regex(file_text, '\r?\n')[:-2] AS lines, string_split(lines[1], ',') AS header,
           CASE lines[1]
               WHEN 't,value' THEN 'gauge'
               WHEN 't,count' THEN 'counter'
               WHEN 't,count,max,mean,min,stddev,p50,p75,p95,p98,p99,p999' THEN 'histogram'
               WHEN 't,count,mean_rate,m1_rate,m5_rate,m15_rate,rate_unit' THEN 'meter'
               WHEN 't,count,max,mean,min,stddev,p50,p75,p95,p98,p99,p999,'
                    || 'mean_rate,m1_rate,m5_rate,m15_rate,rate_unit,duration_unit' THEN 'timer' END AS kind
    FROM metric_files
), placed AS (
    SELECT file_path, kind, header, unnest(lines) AS line, unnest(generate_series(1, len(lines)))::INT AS line_no
    FROM files
    WHERE kind IS NOT NULL
), valid AS (
    SELECT *, string_split(line, ',') AS fields, [try_cast(x AS DOUBLE) FOR x IN fields] AS n,
           if(kind = 'timer', 1e6, 1) AS scale
    FROM placed
    WHERE if(kind = 'gauge', len(fields) > 1, len(fields) = len(header))
      AND list_bool_and([
              CASE WHEN header[i] IN ('t', 'count') THEN regexp_full_match(fields[i], '[+-]?[0-9]+')
                   WHEN header[i] IN ('value', 'rate_unit', 'duration_unit') THEN true
                   ELSE n[i] IS NOT NULL AND regexp_full_match(fields[i], 'NaN|[0-9.eE+-]+') END
              FOR i IN generate_series(1, len(header))])
)
SELECT file_path, line_no, split_part(file_path, '/', 1) AS host_name,
       regexp_extract(file_path, '^[^/]*/(.*)\.csv$', 1) AS metric_name, kind, epoch_ms(fields[1]::BIGINT * 1000) AS ts,
       if(kind = 'gauge', line[len(fields[1]) + 2:], NULL) AS gauge_text,
       if(kind = 'gauge', NULL, try_cast(fields[2] AS BIGINT)) AS total,
       n[list_position(header, 'min')] * scale AS min_value, n[list_position(header, 'max')] * scale AS max_value,
       n[list_position(header, 'mean')] * scale AS mean_value, n[list_position(header, 'stddev')] * scale AS stddev_value,
       n[list_position(header, 'p50')] * scale AS p50, n[list_position(header, 'p75')] * scale AS p75,
       n[list_position(header, 'p95')] * scale AS p95, n[list_position(header, 'p98')] * scale AS p98,
       n[list_position(header, 'p99')] * scale AS p99, n[list_position(header, 'p999')] * scale AS p999,
       n[list_position(header, 'mean_rate')] AS mean_rate, n[list_position(header, 'm1_rate')] AS m1_rate,
       n[list_position(header, 'm5_rate')] AS m5_rate, n[list_position(header, 'm15_rate')] AS m15_rate
FROM valid

SELECT doc_id, doc_type, shape,
       if(json_type(j, '$.applicationId') = 'VARCHAR', j ->> 'applicationId', NULL) AS application_id,
       if(json_type(j, '$.executorId') = 'VARCHAR', j ->> 'executorId', NULL) AS executor_id,
       parsed_ts AS ts, if(shape = 'number', try_cast(payload::VARCHAR AS DOUBLE), NULL) AS number_value,
       n['count']::BIGINT AS total, n['mean rate'] AS mean_rate, n['1-minute rate'] AS m1_rate,
       n['5-minute rate'] AS m5_rate, n['15-minute rate'] AS m15_rate,
       n['min'] * 1e6 AS min_value, n['max'] * 1e6 AS max_value, n['mean'] * 1e6 AS mean_value,
       n['stddev'] * 1e6 AS stddev_value, n['median'] * 1e6 AS p50, n['75th percentile'] * 1e6 AS p75,
       n['95th percentile'] * 1e6 AS p95, n['98th percentile'] * 1e6 AS p98, n['99th percentile'] * 1e6 AS p99,
       n['999th percentile'] * 1e6 AS p999
FROM stored_payloads LEFT JOIN full_timestamps USING (doc_id)
WHERE doc_type != 'spark_event' AND json_type(payload) != 'NULL'

WITH listed AS (
    SELECT reading_id, metric_name, ts,
           ['count']
           || if(kind = 'histogram', [], ['mean rate', '1-minute rate', '5-minute rate', '15-minute rate'])
           || if(kind = 'meter', [], ['min', 'max', 'mean', 'stddev', 'median', '75th percentile', '95th percentile',
                                      '98th percentile', '99th percentile', '999th percentile']) AS names,
           [total::DOUBLE]
           || if(kind = 'histogram', [], [mean_rate, m1_rate, m5_rate, m15_rate])
           || if(kind = 'meter', [], [x / 1e6 FOR x IN [min_value, max_value, mean_value, stddev_value,
                                                        p50, p75, p95, p98, p99, p999]]) AS numbers
    FROM labelled_readings
    WHERE kind IN ('histogram', 'meter', 'timer')
)
SELECT reading_id, unnest(range(len(names)))::INT AS field_no, metric_name, ts,
       unnest(names) AS field_name, unnest(numbers) AS field_value
FROM listed

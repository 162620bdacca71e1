SELECT reading_id, application_id, executor_id, host_name, ts,
       (row_number() OVER (
            PARTITION BY application_id, executor_id, host_name, ts
            ORDER BY list_position(['gauge', 'counter', 'histogram', 'meter', 'timer'], kind), metric_name, reading_id
        ) - 1)::INT AS item_no
FROM labelled_readings

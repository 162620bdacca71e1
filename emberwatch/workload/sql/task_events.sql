-- The three task classes with their fields. Absent metrics count as 0.
SELECT *, (j ->> 'Stage ID')::BIGINT AS stage_id, (j ->> 'Stage Attempt ID')::BIGINT AS stage_attempt,
       (j ->> '/Task Info/Task ID')::BIGINT AS task_id, (j ->> '/Task Info/Attempt')::BIGINT AS attempt_no,
       j ->> '/Task Info/Locality' AS locality, (j ->> '/Task Info/Launch Time')::BIGINT AS launch_ms,
       (j ->> '/Task Info/Getting Result Time')::BIGINT AS fetch_ms,
       (j ->> '/Task Info/Finish Time')::BIGINT AS finish_ms, finish_ms - launch_ms AS duration_ms,
       event_class = 'TaskEnd' AND coalesce((j ->> '/Task Info/Failed')::BOOLEAN, false) AS failed,
       coalesce((j ->> '/Task Info/Killed')::BOOLEAN, false) AS killed,
       coalesce((j ->> '/Task Info/Speculative')::BOOLEAN, false) AS speculative,
       j ->> '/Task End Reason/Reason' AS end_reason,
       coalesce((j ->> '/Task Metrics/Executor Run Time')::BIGINT, 0) AS run_ms,
       coalesce((j ->> '/Task Metrics/JVM GC Time')::BIGINT, 0) AS gc_ms,
       coalesce((j ->> '/Task Metrics/Input Metrics/Bytes Read')::BIGINT, 0) AS input_bytes,
       coalesce((j ->> '/Task Metrics/Shuffle Read Metrics/Remote Bytes Read')::BIGINT, 0)
       + coalesce((j ->> '/Task Metrics/Shuffle Read Metrics/Local Bytes Read')::BIGINT, 0) AS shuffle_read_bytes,
       coalesce((j ->> '/Task Metrics/Shuffle Write Metrics/Shuffle Bytes Written')::BIGINT, 0) AS shuffle_write_bytes,
       input_bytes + shuffle_read_bytes AS task_bytes
FROM scheduler_events
WHERE event_class LIKE 'Task%'

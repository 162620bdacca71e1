-- The distinct events of the thirteen scheduler classes, with their own time, host and executor.
SELECT log_id, seq, ingest_ts, line_text, j, event_class,
       (CASE event_class
            WHEN 'JobStart' THEN j ->> 'Submission Time'
            WHEN 'JobEnd' THEN j ->> 'Completion Time'
            WHEN 'StageSubmitted' THEN j ->> '/Stage Info/Submission Time'
            WHEN 'StageCompleted' THEN j ->> '/Stage Info/Completion Time'
            WHEN 'TaskStart' THEN j ->> '/Task Info/Launch Time'
            WHEN 'TaskGettingResult' THEN j ->> '/Task Info/Getting Result Time'
            WHEN 'TaskEnd' THEN j ->> '/Task Info/Finish Time'
            ELSE j ->> 'Timestamp' END)::BIGINT AS own_ms,
       CASE WHEN event_class LIKE 'Task%' THEN j ->> '/Task Info/Host'
            WHEN event_class = 'ExecutorAdded' THEN j ->> '/Executor Info/Host'
            WHEN event_class LIKE 'Block%' THEN j ->> '/Block Manager ID/Host' END AS host_name,
       CASE WHEN event_class LIKE 'Task%' THEN j ->> '/Task Info/Executor ID'
            WHEN event_class LIKE 'Executor%' THEN j ->> 'Executor ID'
            WHEN event_class LIKE 'Block%' THEN j ->> '/Block Manager ID/Executor ID' END AS executor_id,
       epoch_ms(coalesce(own_ms, epoch_ms(ingest_ts))) AS event_ts
FROM parsed_lines
WHERE event_class IN ('ApplicationStart', 'ApplicationEnd', 'JobStart', 'JobEnd', 'StageSubmitted', 'StageCompleted',
                      'TaskStart', 'TaskGettingResult', 'TaskEnd', 'ExecutorAdded', 'ExecutorRemoved',
                      'BlockManagerAdded', 'BlockManagerRemoved')

-- Stage submissions and completions with their fields.
SELECT *, (j ->> '/Stage Info/Stage ID')::BIGINT AS stage_id,
       (j ->> '/Stage Info/Stage Attempt ID')::BIGINT AS stage_attempt, j ->> '/Stage Info/Stage Name' AS stage_name,
       (j ->> '/Stage Info/Submission Time')::BIGINT AS submitted_ms,
       (j ->> '/Stage Info/Completion Time')::BIGINT AS completed_ms,
       j ->> '/Stage Info/Failure Reason' AS failure_reason, event_class = 'StageCompleted' AS done
FROM scheduler_events
WHERE event_class LIKE 'Stage%'

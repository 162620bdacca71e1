-- Task ends, but for those that end a finished task a second time.
SELECT * FROM task_events WHERE event_class = 'TaskEnd' AND end_reason IS DISTINCT FROM 'Resubmitted'

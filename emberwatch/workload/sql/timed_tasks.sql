-- Ended tasks whose launch and finish times make sense.
SELECT * FROM ended_tasks WHERE 0 < launch_ms AND launch_ms <= finish_ms

SELECT reading_id, metric_name, application_id, executor_id, metric FROM labelled_readings

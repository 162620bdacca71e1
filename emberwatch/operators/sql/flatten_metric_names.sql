SELECT reading_id, metric_name, metric_key FROM labelled_readings

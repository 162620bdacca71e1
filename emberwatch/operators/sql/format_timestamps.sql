SELECT reading_id, ts, timestamp_text FROM labelled_readings

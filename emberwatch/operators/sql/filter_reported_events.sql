SELECT log_id, seq, event_class, ingest_ts, line_text FROM scheduler_events

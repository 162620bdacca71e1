SELECT DISTINCT reading_id, COLUMNS('_rate$') * 3600 FROM snapshots WHERE kind IN ('meter', 'timer')

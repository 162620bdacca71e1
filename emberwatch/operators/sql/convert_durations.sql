SELECT DISTINCT reading_id, COLUMNS('_value$|^p[0-9]') / 1e6 FROM snapshots WHERE kind = 'timer'

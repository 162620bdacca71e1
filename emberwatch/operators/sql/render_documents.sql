SELECT reading_id, document FROM rendered_readings WHERE NOT legacy

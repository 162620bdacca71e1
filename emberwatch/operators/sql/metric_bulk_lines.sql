SELECT reading_id, concat('{"index":{"_type":', to_json(metric_key), '}}') AS action_line, document
FROM metric_documents

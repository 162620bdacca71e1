SELECT DISTINCT doc_id, field_path, value_type AS found_type, index_name,
       first_value(value_type) OVER arrival AS mapped_type, first_value(doc_id) OVER arrival AS first_doc_id
FROM document_values
WHERE NOT list_contains(names, 'timestamp')
WINDOW arrival AS (PARTITION BY index_name, field_path ORDER BY stored_ts, doc_id, value_type)
QUALIFY found_type != mapped_type

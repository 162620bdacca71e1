SELECT index_name, doc_type, field_path, if(names[-1] = 'timestamp', 'date', value_type) AS field_type,
       count(DISTINCT doc_id) AS documents, min(stored_ts) AS first_stored_ts
FROM document_values
WHERE value_type != 'object'
GROUP BY ALL

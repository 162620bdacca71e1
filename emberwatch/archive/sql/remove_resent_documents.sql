SELECT first(doc_id ORDER BY stored_ts, doc_id) AS doc_id, index_name, doc_type, count(*) AS copies,
       max(stored_ts) AS last_stored_ts
FROM stored_documents d
GROUP BY index_name, doc_type, doc_json, if(doc_json IS NULL, d.doc_id, NULL)

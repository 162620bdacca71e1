-- The documents whose timestamp is a real instant in exactly the form that the writers use.
SELECT doc_id, stored_ts, time_text, parsed_ts
FROM readable_documents JOIN parse_document_timestamps USING (doc_id)
WHERE status = 'ok' AND regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}')

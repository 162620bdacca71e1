-- The stored documents that are one complete JSON object, and their timestamp if it is a string.
SELECT *, if(json_type(j, '$.timestamp') = 'VARCHAR', j ->> 'timestamp', NULL) AS time_text
FROM (SELECT *, CASE WHEN json_valid(doc_json) THEN doc_json::JSON END AS j FROM stored_documents)
WHERE json_type(j) = 'OBJECT'

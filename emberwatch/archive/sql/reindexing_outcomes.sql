-- What reindexing does with each document. The edited text is checked on cases worked out by hand.
WITH ranked AS (
    SELECT doc_id, concat('http://localhost:9200/', index_name, '/') AS index_url,
           row_number() OVER (PARTITION BY index_name, doc_type, doc_json ORDER BY stored_ts, doc_id) AS copy
    FROM stored_documents
)
SELECT doc_id, index_url,
       CASE WHEN head_status = 200 THEN 'exists'
            WHEN head_status IS NOT NULL AND put_status = 200 THEN 'created' ELSE 'failed' END AS setup,
       CASE WHEN j IS NULL THEN 'unreadable' WHEN copy > 1 THEN 'double'
            WHEN setup = 'failed' THEN 'withheld' ELSE 'delivered' END AS outcome,
       if(outcome = 'delivered', coalesce(new_text, time_text), NULL) AS timestamp_text
FROM ranked
LEFT JOIN index_targets USING (index_url)
LEFT JOIN readable_documents USING (doc_id)
LEFT JOIN repair_week_year_timestamps USING (doc_id)

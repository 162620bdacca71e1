SELECT request_id, item_no, status, if(status IS NULL OR status = 429 OR status >= 500, 'retry', 'dead') AS disposition,
       if(status IS NULL, NULL, item ->> '/index/error/type') AS error_type, action_line, document
FROM recorded_pairs
WHERE status IS NULL OR status NOT BETWEEN 200 AND 299

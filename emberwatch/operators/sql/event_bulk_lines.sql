SELECT log_id, seq, '{"index":{}}' AS action_line, document FROM event_documents

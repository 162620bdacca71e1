SELECT request_id, item_no, split_part(url, '/', 4) AS index_name,
       if(json_type(a, '/index/_type') = 'VARCHAR', a ->> '/index/_type', nullif(split_part(url, '/', 5), '')) AS doc_type,
       if(json_type(d, '/applicationId') = 'VARCHAR', d ->> 'applicationId', NULL) AS application_id, document
FROM (SELECT *, try_cast(action_line AS JSON) AS a, try_cast(document AS JSON) AS d FROM recorded_pairs)

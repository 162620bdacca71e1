-- Every value at any depth that is neither null nor an array, with the member names above it.
WITH RECURSIVE tree AS (
    SELECT doc_id, []::VARCHAR[] AS names, j AS value FROM readable_documents
    UNION ALL
    SELECT doc_id, if(json_type(value) = 'OBJECT', list_append(names, member), names), child
    FROM (
        SELECT *, unnest(json_keys(value)) AS member,
               unnest(if(json_type(value) = 'OBJECT', json_extract(value, '$.*'), json_extract(value, '$[*]'))) AS child
        FROM tree
        WHERE json_type(value) IN ('OBJECT', 'ARRAY')
    )
)
SELECT doc_id, index_name, doc_type, stored_ts, names, array_to_string(names, '.') AS field_path, value,
       CASE json_type(value) WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'DOUBLE' THEN 'double' ELSE 'long' END AS value_type
FROM tree JOIN stored_documents USING (doc_id)
WHERE len(names) > 0 AND json_type(value) NOT IN ('NULL', 'ARRAY')

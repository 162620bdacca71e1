SELECT doc_id, coalesce(text, '') AS whole,
       translate(whole, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
FROM documents
WHERE doc_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY text DESC NULLS LAST) = 1

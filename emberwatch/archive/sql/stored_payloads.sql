-- Each readable document's member named like its type, with its shape and its numeric members.
WITH found AS (
    SELECT *, json_extract(j, '$.*')[list_position(json_keys(j), doc_type)] AS payload,
           list_contains(json_keys(payload), 'median') AS has_median,
           list_contains(json_keys(payload), 'mean rate') AS has_rate
    FROM readable_documents
)
SELECT *, CASE WHEN json_type(payload) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
               WHEN has_median AND has_rate THEN 'timer' WHEN has_median THEN 'histogram' WHEN has_rate THEN 'meter'
               ELSE 'other' END AS shape,
       if(has_median OR has_rate,
          map(json_keys(payload), [try_cast(x::VARCHAR AS DOUBLE) FOR x IN json_extract(payload, '$.*')]), NULL) AS n
FROM found

-- What migration does to each document. The edited text is checked on cases worked out by hand.
SELECT doc_id, index_name,
       CASE WHEN list_contains(json_keys(j), 'stageComleted') THEN 'renamed'
            WHEN shape = 'histogram' THEN 'rescaled' ELSE 'none' END AS correction,
       if(correction = 'rescaled', n['mean'] * 1e6, NULL) AS histogram_mean,
       if(correction = 'rescaled', n['max'] * 1e6, NULL) AS histogram_max
FROM stored_payloads

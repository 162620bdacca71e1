WITH texts AS (
    SELECT doc_id AS id, false AS is_item, lowered FROM identified_documents
    UNION ALL
    SELECT item_id, true, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM benchmark
    WHERE item_id IS NOT NULL
), worded AS MATERIALIZED (
    SELECT id, is_item, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           len(words) AS n_words, row_number() OVER () AS text_no
    FROM texts
), stretches AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
), windows AS (
    SELECT id AS item_id, onward AS passage FROM stretches WHERE is_item AND place <= greatest(n_words - 9, 1)
), passages AS (
    SELECT id, place, onward[:size] AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(passage)) FROM windows)) AS size FROM stretches WHERE NOT is_item)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(passage))) AS hit
    FROM passages JOIN windows USING (passage)
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, n_words

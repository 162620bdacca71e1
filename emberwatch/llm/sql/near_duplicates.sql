WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words FROM identified_documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(size - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT ours.doc_id AS origin, theirs.doc_id AS partner
    FROM sized ours JOIN sized theirs USING (shingle)
    GROUP BY origin, partner, ours.n_shingles, theirs.n_shingles
    HAVING 100 * count(*) >= 85 * (ours.n_shingles + theirs.n_shingles - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, partner FROM reach JOIN links ON reached = origin
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles

SELECT index_name, field_path,
       row_number() OVER (PARTITION BY index_name, field_path ORDER BY documents DESC, term)::INT AS term_rank,
       term, documents
FROM (
    SELECT index_name, field_path, value ->> '$' AS term, count(DISTINCT doc_id) AS documents
    FROM document_values
    WHERE value_type = 'string' AND names[-1] != 'timestamp'
    GROUP BY ALL
)
QUALIFY term_rank <= 10

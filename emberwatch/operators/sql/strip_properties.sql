-- Covers properties that are a flat object or null and stand last or directly after the class.
WITH forms AS (SELECT ',\s*"Properties"\s*:\s*(?:null|\{(?:[^"{}]|"(?:[^"\\]|\\.)*")*\})' AS member)
SELECT log_id, seq, event_class,
       CASE WHEN event_class IN ('JobStart', 'StageSubmitted')
            THEN regexp_replace(regexp_replace(trim(line_text), (SELECT member || '\}$' FROM forms), '}'),
                                (SELECT '^(\{"Event":\s*"\w+")' || member FROM forms), '\1')
            ELSE trim(line_text) END AS payload
FROM scheduler_events

WITH matched AS (
    SELECT doc_id, json_type(j, '$.timestamp') AS given,
           regexp_extract(
               time_text,
               '^(\d{4})(?:-(\d\d)(?:-(\d\d)(?:T(\d\d)(?::(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?)?'
               || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?)?)?$',
               ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'sign', 'oh', 'om']) AS p
    FROM readable_documents
), fields AS (
    SELECT doc_id, given,
           try_cast(concat(nullif(p.y, '0000'), '-', if(p.mo = '', '01', p.mo), '-', if(p.d = '', '01', p.d)) AS DATE) AS day,
           ('0' || p.h)::BIGINT AS h, ('0' || p.mi)::BIGINT AS mi, ('0' || p.s)::BIGINT AS s,
           rpad(p.f, 3, '0')::BIGINT AS milli, ('0' || p.om)::BIGINT AS om,
           if(p.sign = '-', -1, 1) * (('0' || p.oh)::BIGINT * 60 + om) AS zone
    FROM matched
), instants AS (
    SELECT doc_id, given, true AS readable,
           if(h < 24 AND mi < 60 AND s < 60 AND om < 60 AND abs(zone) <= 1080,
              epoch_ms(epoch_ms(day::TIMESTAMP) + ((h * 60 + mi - zone) * 60 + s) * 1000 + milli), NULL) AS parsed_ts
    FROM fields
)
SELECT doc_id,
       CASE WHEN readable IS NULL THEN 'unreadable' WHEN coalesce(given, 'NULL') = 'NULL' THEN 'missing'
            WHEN parsed_ts IS NULL THEN 'invalid' ELSE 'ok' END AS status,
       parsed_ts
FROM stored_documents LEFT JOIN instants USING (doc_id)

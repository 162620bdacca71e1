WITH checked AS (
    SELECT doc_id, time_text AS old_text, (epoch_ms(parsed_ts) - epoch_ms(stored_ts)) / 86400000 AS days_ahead,
           CASE WHEN regexp_matches(time_text, '-12-(2[6-9]|3.)T') AND days_ahead > 300 THEN -1
                WHEN regexp_matches(time_text, '-01-0[1-3]T') AND days_ahead < -300 THEN 1 END AS shift
    FROM full_timestamps
)
SELECT doc_id, old_text, printf('%04d', old_text[:4]::INT + shift) || old_text[5:] AS new_text,
       epoch_ms(epoch_ms(strptime(new_text, '%Y-%m-%dT%H:%M:%S.%g%z'))) AS repaired_ts
FROM checked
WHERE shift IS NOT NULL

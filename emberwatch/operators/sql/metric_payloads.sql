-- Each reading's payload in the legacy format and, with histograms unscaled, in the current one.
WITH fields AS (
    SELECT reading_id, field_no, field_name, total, unnest([true, false]) AS legacy,
           unnest([field_value, field_value * if(kind = 'histogram', 1e6, 1)]) AS number
    FROM metric_payload_fields JOIN labelled_readings USING (reading_id)
)
SELECT reading_id, legacy,
       '{' || string_agg(
           concat('"', field_name, '":',
                  coalesce(CASE WHEN field_no = 0 THEN total::VARCHAR WHEN isnan(number) THEN '"NaN"'
                                ELSE number::VARCHAR END, 'null')),
           ',' ORDER BY field_no) || '}' AS payload
FROM fields
GROUP BY reading_id, legacy
UNION ALL
SELECT reading_id, unnest([true, false]), coalesce(if(kind = 'gauge', value_json, total::VARCHAR), 'null')
FROM labelled_readings
WHERE kind IN ('gauge', 'counter')

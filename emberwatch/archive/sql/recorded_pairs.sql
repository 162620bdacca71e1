-- Every pair of action and document in the distinct requests, with the response's item at its place.
WITH placed AS (
    SELECT *, unnest(range((len(lines) - 1) // 2))::INT AS item_no
    FROM (
        SELECT DISTINCT request_id, url, http_status, string_split(request_body, chr(10)) AS lines,
               CASE WHEN http_status = 200 AND json_valid(response_json)
                    THEN json_extract(response_json, '$.items[*]') END AS items
        FROM bulk_requests
    )
)
SELECT request_id, item_no, url, http_status, lines[2 * item_no + 1] AS action_line, lines[2 * item_no + 2] AS document,
       items[item_no + 1] AS item, if(http_status = 200, (item ->> '/index/status')::INT, http_status) AS status
FROM placed

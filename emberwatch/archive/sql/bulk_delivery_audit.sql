SELECT split_part(r.url, '/', 4) AS index_name, epoch_ms(epoch_ms(sent_ts))::DATE AS sent_day,
       count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (WHERE r.http_status IS DISTINCT FROM 200) AS failed_requests,
       count(item_no) AS documents,
       count(item_no) FILTER (WHERE r.http_status = 200 AND status BETWEEN 200 AND 299) AS stored,
       count(item_no) FILTER (WHERE r.http_status = 200 AND status NOT BETWEEN 200 AND 299) AS rejected,
       count(item_no) FILTER (WHERE r.http_status != 200) AS refused,
       count(item_no) FILTER (WHERE status IS NULL) AS unconfirmed
FROM (SELECT DISTINCT request_id, url, sent_ts, http_status FROM bulk_requests) r
LEFT JOIN recorded_pairs USING (request_id)
GROUP BY ALL

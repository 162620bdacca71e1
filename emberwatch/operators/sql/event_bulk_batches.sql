SELECT log_id, batch_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS events,
       epoch_ms(arg_min(arrival_ms, seq)) AS opened_ts,
       CASE WHEN count(*) = 1002 THEN 'count'
            WHEN arg_max(arrival_ms, seq) - arg_min(arrival_ms, seq) > 30000 THEN 'deadline'
            WHEN bool_or(ends) THEN 'end' ELSE 'open' END AS closed_by,
       if(closed_by = 'open', NULL, arg_max(arrival_ms, seq) - arg_min(arrival_ms, seq)) AS wait_ms
FROM assign_bulk_batches
GROUP BY log_id, batch_no

-- Walks every log one event at a time.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT log_id, seq, epoch_ms(ingest_ts) AS arrival_ms, event_class = 'ApplicationEnd' AS ends,
           row_number() OVER (PARTITION BY log_id ORDER BY seq) AS place
    FROM scheduler_events
), walk AS (
    SELECT *, 0::BIGINT AS batch_no, 1 AS held, arrival_ms AS opened_ms, ends AS closes FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, batch_no + closes::INT, if(closes, 1, held + 1), if(closes, n.arrival_ms, opened_ms),
           n.ends OR (NOT closes AND (held + 1 = 1002 OR n.arrival_ms - opened_ms > 30000))
    FROM walk w JOIN numbered n ON n.log_id = w.log_id AND n.place = w.place + 1
)
SELECT log_id, seq, arrival_ms, ends, batch_no FROM walk

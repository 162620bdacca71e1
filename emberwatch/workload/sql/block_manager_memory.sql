-- For every event, looks up the latest event of each of the log's managers.
WITH changes AS (
    SELECT log_id, seq, executor_id, event_ts, event_class = 'BlockManagerAdded' AS live,
           if(live, coalesce((j ->> 'Maximum Memory')::BIGINT, 0), 0) AS memory
    FROM scheduler_events
    WHERE event_class LIKE 'Block%' AND executor_id IS NOT NULL
), states AS (
    SELECT e.log_id, e.seq, e.executor_id, e.event_ts, arg_max(m.live, m.seq) AS live, arg_max(m.memory, m.seq) AS memory
    FROM changes e JOIN changes m ON m.log_id = e.log_id AND m.seq <= e.seq
    GROUP BY e.log_id, e.seq, e.executor_id, e.event_ts, m.executor_id
)
SELECT log_id, seq, executor_id, event_ts, count(*) FILTER (WHERE live) AS live_managers,
       sum(memory)::BIGINT AS total_memory
FROM states
GROUP BY ALL

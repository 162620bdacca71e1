WITH phases AS (
    SELECT *, coalesce((j ->> '/Task Metrics/Executor Deserialize Time')::BIGINT, 0) AS unpacking,
           coalesce((j ->> '/Task Metrics/Result Serialization Time')::BIGINT, 0) AS packing,
           coalesce((j ->> '/Task Metrics/Shuffle Read Metrics/Fetch Wait Time')::BIGINT, 0) AS waiting,
           if(fetch_ms > 0 AND fetch_ms <= finish_ms, finish_ms - fetch_ms, 0) AS getting
    FROM timed_tasks
)
SELECT log_id, coalesce(locality, '') AS locality, count(*) AS tasks, sum(duration_ms)::BIGINT AS duration_ms,
       sum(unpacking)::BIGINT AS deserialize_ms, sum(run_ms)::BIGINT AS run_ms, sum(packing)::BIGINT AS serialize_ms,
       sum(gc_ms)::BIGINT AS gc_ms, sum(waiting)::BIGINT AS fetch_wait_ms, sum(getting)::BIGINT AS getting_result_ms,
       sum(greatest(duration_ms - unpacking - run_ms - packing - getting, 0))::BIGINT AS scheduler_delay_ms
FROM phases
GROUP BY ALL

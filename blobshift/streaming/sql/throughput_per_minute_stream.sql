-- Bytes per request and one-minute event-time window (DuckDB).
WITH e AS (SELECT * FROM task_events WHERE kind = 'task_end' AND bytes IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
SELECT request_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS tasks, sum(bytes) / 1048576.0 / 60 AS mib_per_s
FROM e GROUP BY 1, 2

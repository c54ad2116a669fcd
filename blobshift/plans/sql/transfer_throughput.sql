-- Wall time and MiB/s of each finished run (DuckDB).
WITH e AS (SELECT * FROM task_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
r AS (
  SELECT run_id, min(request_id) AS request_id,
         min(event_time) FILTER (WHERE kind = 'job_start') AS s, max(event_time) FILTER (WHERE kind = 'job_end') AS t,
         CAST(coalesce(sum(bytes) FILTER (WHERE kind = 'task_end'), 0) AS BIGINT) AS bytes,
         count(*) FILTER (WHERE kind = 'task_end' AND bytes IS NOT NULL) AS tasks
  FROM e GROUP BY run_id
)
SELECT run_id, request_id, (epoch_us(t) - epoch_us(s)) / 1e6 AS seconds, bytes, tasks,
       CASE WHEN epoch_us(t) > epoch_us(s) THEN bytes / 1048576.0 / ((epoch_us(t) - epoch_us(s)) / 1e6) END AS mib_per_s
FROM r WHERE s IS NOT NULL AND t IS NOT NULL

-- Bytes per run and executor with the executor's share (DuckDB).
WITH e AS (SELECT * FROM task_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
x AS (SELECT run_id, executor, count(*) AS tasks, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes FROM e WHERE kind = 'task_end' GROUP BY ALL),
t AS (SELECT run_id, sum(bytes) AS total FROM e WHERE kind = 'task_end' GROUP BY run_id)
SELECT run_id, executor, tasks, bytes, CASE WHEN coalesce(total, 0) <> 0 THEN bytes / total END AS share FROM x JOIN t USING (run_id)

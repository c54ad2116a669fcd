-- Runs, status, ranges done and bytes per request (DuckDB).
WITH e AS (SELECT * FROM task_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
p AS (
  SELECT request_id, part_index, max(bytes) AS b FROM e WHERE kind = 'task_end' AND part_index IS NOT NULL
  GROUP BY request_id, part_index
), pp AS (SELECT request_id, count(*) AS parts_done, CAST(sum(coalesce(b, 0)) AS BIGINT) AS bytes_done FROM p GROUP BY request_id)
SELECT e.request_id, count(DISTINCT run_id) AS runs,
       CASE WHEN bool_or(kind = 'job_end') THEN 'finished' ELSE 'stopped' END AS status,
       coalesce(max(pp.parts_done), 0) AS parts_done, CAST(coalesce(max(pp.bytes_done), 0) AS BIGINT) AS bytes_done,
       count(*) FILTER (WHERE kind = 'task_failed') AS failures, max(event_time) AS last_event
FROM e LEFT JOIN pp USING (request_id) GROUP BY e.request_id

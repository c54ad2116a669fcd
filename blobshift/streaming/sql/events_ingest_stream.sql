-- Well-formed task events, each event_id once (DuckDB).
SELECT event_id, run_id, request_id, part_index, attempt, executor, kind, bytes, event_time, ingested_at, message
FROM task_events
WHERE (kind IN ('task_start', 'task_end', 'task_failed') AND part_index IS NOT NULL AND attempt IS NOT NULL)
   OR (kind IN ('job_start', 'job_end') AND part_index IS NULL)
QUALIFY row_number() OVER (PARTITION BY event_id) = 1

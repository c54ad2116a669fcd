-- Task starts, failures and retries per executor (DuckDB).
WITH e AS (SELECT * FROM task_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
SELECT executor, CASE WHEN contains(executor, '@') THEN substr(executor, strpos(executor, '@') + 1) ELSE executor END AS host,
       count(*) FILTER (WHERE kind = 'task_start') AS starts,
       count(*) FILTER (WHERE kind = 'task_failed') AS failures,
       count(*) FILTER (WHERE kind = 'task_start' AND attempt > 1) AS retries,
       CASE WHEN count(*) FILTER (WHERE kind = 'task_start') > 0
            THEN count(*) FILTER (WHERE kind = 'task_failed') / count(*) FILTER (WHERE kind = 'task_start') END AS failure_rate
FROM e WHERE executor IS NOT NULL GROUP BY executor

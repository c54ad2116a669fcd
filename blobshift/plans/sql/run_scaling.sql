-- Attempts at one time, hosts and copy rate of each run (DuckDB).
WITH e AS (SELECT * FROM task_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
a AS (
  SELECT run_id, part_index, attempt, min(event_time) FILTER (kind = 'task_start') AS s,
         max(event_time) FILTER (kind IN ('task_end', 'task_failed')) AS t,
         sum(bytes) FILTER (kind = 'task_end') AS n
  FROM e WHERE run_id IS NOT NULL AND part_index IS NOT NULL AND attempt IS NOT NULL GROUP BY ALL
), lasting AS (
  SELECT a.* REPLACE (coalesce(t, last) AS t)
  FROM a JOIN (SELECT run_id, max(event_time) AS last FROM e GROUP BY run_id) USING (run_id)
  WHERE s IS NOT NULL AND coalesce(t, last) > s
), steps AS (
  SELECT run_id, moment, sum(more) AS more
  FROM (SELECT run_id, s AS moment, 1 AS more FROM lasting UNION ALL SELECT run_id, t, -1 FROM lasting) GROUP BY ALL
), peaks AS (
  SELECT run_id, max(now) AS peak
  FROM (SELECT run_id, sum(more) OVER (PARTITION BY run_id ORDER BY moment) AS now FROM steps) GROUP BY run_id
), hosts AS (
  SELECT run_id, count(DISTINCT CASE WHEN contains(executor, '@') THEN regexp_extract(executor, '(?s)^[^@]*@(.*)$', 1) ELSE executor END) AS hosts
  FROM e JOIN lasting USING (run_id, part_index, attempt) WHERE executor IS NOT NULL GROUP BY run_id
)
SELECT run_id, count(*) AS attempts, CAST(any_value(peak) AS BIGINT) AS peak_tasks,
       (epoch_us(max(t)) - epoch_us(min(s))) / 1e6 AS seconds,
       sum(epoch_us(t) - epoch_us(s)) / (epoch_us(max(t)) - epoch_us(min(s))) AS mean_tasks,
       CAST(coalesce(any_value(hosts), 0) AS BIGINT) AS hosts,
       coalesce(sum(n), 0) / 1048576 / ((epoch_us(max(t)) - epoch_us(min(s))) / 1e6) / any_value(hosts) AS mib_per_s_per_host
FROM lasting JOIN peaks USING (run_id) LEFT JOIN hosts USING (run_id) GROUP BY run_id

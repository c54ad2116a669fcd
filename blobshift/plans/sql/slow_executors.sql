-- Executors with median copy rate under half the overall median (DuckDB).
WITH e AS (SELECT * FROM task_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
a AS (
  SELECT run_id, part_index, attempt,
         min(event_time) FILTER (WHERE kind = 'task_start') AS s,
         max(event_time) FILTER (WHERE kind = 'task_end') AS t,
         arg_max(executor, event_time) FILTER (WHERE kind = 'task_end') AS executor,
         arg_max(bytes, event_time) FILTER (WHERE kind = 'task_end') AS bytes
  FROM e WHERE kind IN ('task_start', 'task_end') GROUP BY run_id, part_index, attempt
), d AS (
  SELECT executor, bytes / ((epoch_us(t) - epoch_us(s)) / 1e6) AS rate FROM a
  WHERE s IS NOT NULL AND t IS NOT NULL AND bytes IS NOT NULL AND epoch_us(t) > epoch_us(s)
), o AS (SELECT quantile_disc(rate, 0.5) AS overall FROM d)
SELECT executor, count(*) AS attempts, quantile_disc(rate, 0.5) AS median_rate, any_value(o.overall) AS overall
FROM d, o GROUP BY executor HAVING quantile_disc(rate, 0.5) < any_value(o.overall) / 2

-- Task attempts slower than three times their run's lower median (DuckDB).
WITH e AS (SELECT * FROM task_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
a AS (
  SELECT run_id, part_index, attempt,
         min(event_time) FILTER (WHERE kind = 'task_start') AS s,
         max(event_time) FILTER (WHERE kind = 'task_end') AS t,
         arg_max(executor, event_time) FILTER (WHERE kind = 'task_end') AS executor
  FROM e WHERE kind IN ('task_start', 'task_end') GROUP BY run_id, part_index, attempt
), d AS (SELECT *, (epoch_us(t) - epoch_us(s)) / 1e6 AS seconds FROM a WHERE s IS NOT NULL AND t IS NOT NULL),
m AS (SELECT run_id, quantile_disc(seconds, 0.5) AS median FROM d GROUP BY run_id)
SELECT run_id, part_index, attempt, executor, seconds, median FROM d JOIN m USING (run_id) WHERE seconds > 3 * median

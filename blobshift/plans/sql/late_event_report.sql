-- Lateness of task events per day (DuckDB).
WITH e AS (SELECT *, (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS delay FROM task_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
SELECT CAST(to_timestamp(epoch_us(event_time) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS events, count(*) FILTER (WHERE delay > 60) AS late, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 60) / count(*) AS late_share
FROM e GROUP BY 1

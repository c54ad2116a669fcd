-- Bytes copied per UTC day and direction (DuckDB).
WITH e AS (SELECT * FROM task_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
r AS (
  SELECT request_id,
         CASE WHEN coalesce(regexp_full_match(src, '(?s)[A-Za-z][A-Za-z0-9+.\-]*://[^/]+.*') AND NOT regexp_matches(src, '(?s)^\s|\s$'), false)
               AND coalesce(regexp_full_match(dst, '(?s)[A-Za-z][A-Za-z0-9+.\-]*://[^/]+.*') AND NOT regexp_matches(dst, '(?s)^\s|\s$'), false)
              THEN CASE WHEN starts_with(src, 's3://') AND starts_with(dst, 'hdfs://') THEN 'download'
                        WHEN starts_with(src, 'hdfs://') AND starts_with(dst, 's3://') THEN 'upload' END END AS d0,
         regexp_replace(regexp_replace(regexp_extract(CASE WHEN starts_with(src, 's3://') THEN src ELSE dst END, '(?s)^[^:]*://[^/]+(.*)$', 1), '^/', ''), '/$', '') AS k,
         coalesce(part_size, 67108864) AS p, coalesce(block_size, 67108864) AS b
  FROM transfer_requests
), ok AS (
  SELECT request_id, d0 AS direction FROM r
  WHERE d0 IS NOT NULL AND k <> '' AND p > 0 AND p < 2147483648 AND b > 0 AND b < 2147483648 AND p % b = 0
)
SELECT CAST(to_timestamp(epoch_us(e.event_time) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       coalesce(ok.direction, 'unknown') AS direction, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS tasks
FROM e LEFT JOIN ok USING (request_id) WHERE e.kind = 'task_end' AND e.bytes IS NOT NULL GROUP BY 1, 2

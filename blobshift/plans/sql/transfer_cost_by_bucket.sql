-- Bytes and task-seconds per month, source bucket and storage class (DuckDB).
WITH req AS (
  SELECT *, regexp_extract(s3, '^s3://([^/]+)', 1) AS bucket,
         regexp_replace(regexp_replace(regexp_extract(s3, '(?s)^s3://[^/]+(.*)$', 1), '^/', ''), '/$', '') AS key,
         coalesce(part_size, 67108864) AS p, coalesce(block_size, 67108864) AS b
  FROM (SELECT *, CASE WHEN starts_with(src, 's3://') THEN src ELSE dst END AS s3 FROM transfer_requests)
  WHERE (regexp_full_match(src, '(?s)s3://[^/]+.*') AND regexp_full_match(dst, '(?s)hdfs://[^/]+.*')
      OR regexp_full_match(src, '(?s)hdfs://[^/]+.*') AND regexp_full_match(dst, '(?s)s3://[^/]+.*'))
    AND NOT regexp_matches(src, '(?s)^\s|\s$') AND NOT regexp_matches(dst, '(?s)^\s|\s$')
), ok AS (
  SELECT * FROM req WHERE key <> '' AND p > 0 AND p < 2147483648 AND b > 0 AND b < 2147483648 AND p % b = 0
), cur AS (
  SELECT bucket, key, size, storage_class FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
), down AS (SELECT * FROM ok WHERE starts_with(src, 's3://')),
members AS (
  SELECT d.request_id, c.size, c.storage_class, row_number() OVER (PARTITION BY d.request_id ORDER BY c.key) - 1 AS part_index
  FROM down d JOIN cur c ON c.bucket = d.bucket AND starts_with(c.key, d.key || '/') AND NOT ends_with(c.key, '_SUCCESS')
), single AS (
  SELECT d.request_id, c.size, c.storage_class FROM down d JOIN cur c ON c.bucket = d.bucket AND c.key = d.key
  WHERE d.request_id NOT IN (SELECT request_id FROM members)
), e AS (SELECT * FROM task_events WHERE request_id IN (SELECT request_id FROM down) QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
a AS (
  SELECT request_id, part_index, min(event_time) FILTER (kind = 'task_start') AS s,
         max(event_time) FILTER (kind IN ('task_end', 'task_failed')) AS t
  FROM e WHERE run_id IS NOT NULL AND part_index IS NOT NULL AND attempt IS NOT NULL
  GROUP BY request_id, run_id, part_index, attempt HAVING s IS NOT NULL AND t IS NOT NULL
), used AS (
  SELECT request_id, part_index, event_time AS at, coalesce(bytes, 0) AS bytes, 0 AS micros FROM e WHERE kind = 'task_end'
  UNION ALL SELECT request_id, part_index, t, 0, epoch_us(t) - epoch_us(s) FROM a
)
SELECT CAST(date_trunc('month', u.at AT TIME ZONE 'UTC') AS DATE) AS month, d.bucket, coalesce(f.storage_class, m.storage_class) AS storage_class,
       CAST(sum(u.bytes) AS BIGINT) AS bytes, sum(u.micros) / 1e6 AS task_seconds
FROM used u JOIN down d USING (request_id) LEFT JOIN members m USING (request_id, part_index) LEFT JOIN single f USING (request_id)
GROUP BY ALL

-- Download sources in archive storage (DuckDB).
WITH cur AS (
  SELECT bucket, key, size FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
), fetched AS (
  SELECT bucket, key, content FROM object_bytes
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY fetched_at DESC) = 1
), req AS (
  SELECT request_id, concat, regexp_replace(dst, '/$', '') AS root,
         regexp_extract(src, '^s3://([^/]+)', 1) AS bucket,
         regexp_replace(regexp_replace(regexp_extract(src, '(?s)^s3://[^/]+(.*)$', 1), '^/', ''), '/$', '') AS key,
         coalesce(part_size, 67108864) AS p, coalesce(block_size, 67108864) AS b
  FROM transfer_requests
  WHERE regexp_full_match(src, '(?s)s3://[^/]+.*') AND regexp_full_match(dst, '(?s)hdfs://[^/]+.*')
    AND NOT regexp_matches(src, '(?s)^\s|\s$') AND NOT regexp_matches(dst, '(?s)^\s|\s$')
), ok AS (
  SELECT * FROM req WHERE key <> '' AND p > 0 AND p < 2147483648 AND b > 0 AND b < 2147483648 AND p % b = 0
), dir_objs AS (
  SELECT ok.*, c.key AS obj_key, c.size, substr(c.key, length(ok.key) + 2) AS rel
  FROM ok JOIN cur c ON c.bucket = ok.bucket AND starts_with(c.key, ok.key || '/') AND NOT ends_with(c.key, '_SUCCESS')
), files AS (
  SELECT ok.*, c.size FROM ok JOIN cur c ON c.bucket = ok.bucket AND c.key = ok.key
  WHERE ok.request_id NOT IN (SELECT request_id FROM dir_objs)
), allcur AS (
  SELECT bucket, key, size, storage_class FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
)
SELECT f.request_id, f.key, CAST(f.size AS BIGINT) AS size FROM files f JOIN allcur a ON a.bucket = f.bucket AND a.key = f.key
WHERE a.storage_class = 'GLACIER'
UNION ALL
SELECT d.request_id, d.obj_key, d.size FROM dir_objs d JOIN allcur a ON a.bucket = d.bucket AND a.key = d.obj_key
WHERE a.storage_class = 'GLACIER'

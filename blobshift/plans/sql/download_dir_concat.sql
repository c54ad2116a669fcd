-- One joined file per concatenating directory download (DuckDB).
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
), j AS (
  SELECT d.*, fe.content FROM dir_objs d LEFT JOIN fetched fe ON fe.bucket = d.bucket AND fe.key = d.obj_key
  WHERE d.concat
), lay AS (
  SELECT request_id, any_value(root) AS root, count(*) AS n,
         arg_min(size, obj_key) AS first_size,
         min(size) FILTER (WHERE obj_key <> last_key) AS lo, max(size) FILTER (WHERE obj_key <> last_key) AS hi,
         any_value(b) AS b,
         bool_or(content IS NULL OR octet_length(content) <> size) AS changed,
         md5(list_reduce(list(coalesce(content, ''::BLOB) ORDER BY obj_key), lambda x, y: x || y)) AS digest, CAST(sum(size) AS BIGINT) AS total
  FROM (SELECT *, max(obj_key) OVER (PARTITION BY request_id) AS last_key FROM j) GROUP BY request_id
), st AS (
  SELECT *, CASE WHEN NOT (n = 1 OR (lo = first_size AND hi = first_size AND first_size % b = 0)) THEN 'bad_layout'
                 WHEN changed THEN 'source_changed' ELSE 'done' END AS status
  FROM lay
)
SELECT request_id, status, CASE WHEN status = 'done' THEN root END AS path,
       CASE WHEN status = 'done' THEN total END AS length, CASE WHEN status = 'done' THEN digest END AS md5
FROM st

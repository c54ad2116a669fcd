-- Directory download destinations against sources by relative name (DuckDB).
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
), exp AS (
  SELECT d.request_id, d.rel AS name, fe.content FROM dir_objs d LEFT JOIN fetched fe ON fe.bucket = d.bucket AND fe.key = d.obj_key
  WHERE NOT d.concat
), roots AS (SELECT DISTINCT request_id, root FROM dir_objs WHERE NOT concat),
found AS (
  SELECT r.request_id, substr(s.path, length(r.root) + 2) AS name, s.content
  FROM roots r JOIN staged_files s ON starts_with(s.path, r.root || '/')
), kept AS (
  SELECT * FROM found WHERE name <> '_SUCCESS' AND NOT starts_with(regexp_extract(name, '[^/]*$'), '.')
    AND NOT starts_with(name, '_temporary/') AND NOT contains(name, '/_temporary/')
)
SELECT coalesce(e.request_id, k.request_id) AS request_id, coalesce(e.name, k.name) AS name,
       CASE WHEN e.request_id IS NULL THEN 'extra' WHEN k.request_id IS NULL THEN 'missing'
            WHEN e.content IS NULL THEN 'unknown' WHEN e.content = k.content THEN 'equal' ELSE 'different' END AS status
FROM exp e FULL OUTER JOIN kept k ON e.request_id = k.request_id AND e.name = k.name

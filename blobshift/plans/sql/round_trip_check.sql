-- Uploads of earlier download outputs against the original objects (DuckDB).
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
), ureq AS (
  SELECT request_id, src,
         regexp_replace(regexp_replace(regexp_extract(dst, '(?s)^s3://[^/]+(.*)$', 1), '^/', ''), '/$', '') AS k,
         coalesce(part_size, 67108864) AS p, coalesce(block_size, 67108864) AS b
  FROM transfer_requests
  WHERE regexp_full_match(src, '(?s)hdfs://[^/]+.*') AND regexp_full_match(dst, '(?s)s3://[^/]+.*')
    AND NOT regexp_matches(src, '(?s)^\s|\s$') AND NOT regexp_matches(dst, '(?s)^\s|\s$')
), uok AS (
  SELECT * FROM ureq WHERE k <> '' AND p > 0 AND p < 2147483648 AND b > 0 AND b < 2147483648 AND p % b = 0
), named AS (
  SELECT path, length, content, regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS name
  FROM staged_files
), uexact AS (
  SELECT u.request_id, n.path, n.length, n.content FROM uok u JOIN named n ON n.path = u.src WHERE NOT regexp_matches(n.name, '^[_.]')
), usrc AS (
  SELECT * FROM uexact
  UNION ALL
  SELECT u.request_id, n.path, n.length, n.content FROM uok u JOIN named n ON n.folder = u.src
  WHERE NOT regexp_matches(n.name, '^[_.]') AND u.request_id NOT IN (SELECT request_id FROM uexact)
), uploaded AS (
  SELECT request_id, CAST(sum(length) AS BIGINT) AS n,
         list_reduce(list(content ORDER BY path), lambda x, y: x || y) AS bytes
  FROM usrc WHERE length > 0 GROUP BY request_id
), orig AS (
  SELECT f.request_id, r.dst, fe.content FROM files f JOIN fetched fe USING (bucket, key)
  JOIN transfer_requests r ON r.request_id = f.request_id WHERE fe.content IS NOT NULL
)
SELECT u.request_id AS upload_request_id, o.request_id AS download_request_id,
       CAST(octet_length(o.content) AS BIGINT) AS original_length, coalesce(up.n, 0) AS uploaded_length,
       CASE WHEN up.bytes IS NOT NULL AND up.bytes = o.content THEN 'equal' ELSE 'different' END AS status
FROM uok u JOIN orig o ON o.dst = u.src LEFT JOIN uploaded up ON up.request_id = u.request_id

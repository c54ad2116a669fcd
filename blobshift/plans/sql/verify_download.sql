-- Single-object download destinations against source bytes (DuckDB).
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
), src AS (
  SELECT f.*, fe.content FROM files f JOIN fetched fe USING (bucket, key) WHERE fe.content IS NOT NULL
), whole AS (
  SELECT s.request_id, s.root AS path, CAST(NULL AS BIGINT) AS part_index,
         CASE WHEN st.path IS NULL THEN 'missing' WHEN st.content = s.content THEN 'equal' ELSE 'different' END AS status
  FROM src s LEFT JOIN staged_files st ON st.path = s.root WHERE s.concat
), exp AS (
  SELECT request_id, root || '/part-' || printf('%05d', x // p) AS path, CAST(x // p AS BIGINT) AS part_index,
         content[x + 1 : x + least(p, octet_length(content) - x)] AS bytes
  FROM src, unnest(range(0, octet_length(content), p)) AS t(x) WHERE NOT concat
), found AS (
  SELECT s.request_id, st.path, st.content FROM src s JOIN staged_files st ON starts_with(st.path, s.root || '/')
  WHERE NOT s.concat AND regexp_full_match(substr(st.path, length(s.root) + 2), 'part-[0-9]+')
)
SELECT * FROM whole
UNION ALL
SELECT coalesce(e.request_id, f.request_id), coalesce(e.path, f.path), e.part_index,
       CASE WHEN e.path IS NULL THEN 'extra' WHEN f.path IS NULL THEN 'missing' WHEN e.bytes = f.content THEN 'equal' ELSE 'different' END
FROM exp e FULL OUTER JOIN found f ON e.request_id = f.request_id AND e.path = f.path

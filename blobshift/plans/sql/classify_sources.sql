-- Directory, single object or missing for each accepted download (DuckDB).
WITH cur AS (
  SELECT bucket, key, size FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
), req AS (
  SELECT request_id,
         regexp_extract(src, '^s3://([^/]+)', 1) AS bucket,
         regexp_replace(regexp_replace(regexp_extract(src, '(?s)^s3://[^/]+(.*)$', 1), '^/', ''), '/$', '') AS key,
         coalesce(part_size, 67108864) AS p, coalesce(block_size, 67108864) AS b
  FROM transfer_requests
  WHERE regexp_full_match(src, '(?s)s3://[^/]+.*') AND regexp_full_match(dst, '(?s)hdfs://[^/]+.*')
    AND NOT regexp_matches(src, '(?s)^\s|\s$') AND NOT regexp_matches(dst, '(?s)^\s|\s$')
), ok AS (
  SELECT * FROM req WHERE key <> '' AND p > 0 AND p < 2147483648 AND b > 0 AND b < 2147483648 AND p % b = 0
), d AS (
  SELECT ok.request_id, count(c.key) AS n, coalesce(sum(c.size), 0) AS s
  FROM ok LEFT JOIN cur c ON c.bucket = ok.bucket AND starts_with(c.key, ok.key || '/') AND NOT ends_with(c.key, '_SUCCESS')
  GROUP BY ok.request_id
)
SELECT ok.request_id, ok.bucket, ok.key,
       CASE WHEN d.n > 0 THEN 'dir' WHEN f.key IS NOT NULL THEN 'file' ELSE 'missing' END AS source_kind,
       CAST(CASE WHEN d.n > 0 THEN d.n WHEN f.key IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS objects,
       CAST(CASE WHEN d.n > 0 THEN d.s WHEN f.key IS NOT NULL THEN f.size ELSE 0 END AS BIGINT) AS bytes
FROM ok JOIN d USING (request_id) LEFT JOIN cur f ON f.bucket = ok.bucket AND f.key = ok.key

-- Non-empty source files of accepted uploads (DuckDB).
WITH req AS (
  SELECT request_id, concat, src,
         regexp_extract(dst, '^s3://([^/]+)', 1) AS bucket,
         regexp_replace(regexp_replace(regexp_extract(dst, '(?s)^s3://[^/]+(.*)$', 1), '^/', ''), '/$', '') AS key,
         coalesce(part_size, 67108864) AS p, coalesce(block_size, 67108864) AS b
  FROM transfer_requests
  WHERE regexp_full_match(src, '(?s)hdfs://[^/]+.*') AND regexp_full_match(dst, '(?s)s3://[^/]+.*')
    AND NOT regexp_matches(src, '(?s)^\s|\s$') AND NOT regexp_matches(dst, '(?s)^\s|\s$')
), ok AS (
  SELECT * FROM req WHERE key <> '' AND p > 0 AND p < 2147483648 AND b > 0 AND b < 2147483648 AND p % b = 0
), named AS (
  SELECT path, length, content, regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS name
  FROM staged_files
), exact AS (
  SELECT ok.*, n.path, n.length, n.content FROM ok JOIN named n ON n.path = ok.src WHERE NOT regexp_matches(n.name, '^[_.]')
), srcfiles AS (
  SELECT * FROM exact
  UNION ALL
  SELECT ok.*, n.path, n.length, n.content FROM ok JOIN named n ON n.folder = ok.src
  WHERE NOT regexp_matches(n.name, '^[_.]') AND ok.request_id NOT IN (SELECT request_id FROM exact)
), parts AS (
  SELECT s.*, st AS part_start, least(p, length - st) AS part_size,
         row_number() OVER (PARTITION BY request_id ORDER BY path, st) AS part_number,
         count(*) OVER (PARTITION BY request_id) AS n_parts
  FROM srcfiles s, unnest(range(0, length, p)) AS t(st) WHERE length > 0
)
SELECT request_id, path, length FROM srcfiles WHERE length > 0

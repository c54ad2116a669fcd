-- Store folders of part objects: marker and missing numbers (DuckDB).
WITH cur AS (
  SELECT bucket, key FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
), p AS (
  SELECT bucket, regexp_extract(key, '(?s)^(.*)/[^/]*$', 1) AS folder,
         CAST(substr(regexp_extract(key, '[^/]*$'), 6) AS HUGEINT) AS n
  FROM cur WHERE regexp_full_match(regexp_extract(key, '[^/]*$'), 'part-[0-9]+')
), s AS (
  SELECT bucket, folder, count(DISTINCT n) AS parts, CAST(max(n) AS BIGINT) AS max_number,
         count(DISTINCT n) FILTER (WHERE n >= 1) AS in_range
  FROM p GROUP BY bucket, folder
)
SELECT s.bucket, s.folder, s.parts, s.max_number,
       CAST(greatest(s.max_number, 0) - s.in_range AS BIGINT) AS missing,
       m.key IS NOT NULL AS has_marker,
       CASE WHEN m.key IS NOT NULL AND greatest(s.max_number, 0) - s.in_range = 0 THEN 'complete' ELSE 'incomplete' END AS status
FROM s LEFT JOIN cur m ON m.bucket = s.bucket AND m.key = s.folder || '/_SUCCESS'

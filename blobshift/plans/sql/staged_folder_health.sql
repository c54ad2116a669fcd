-- Cluster part folders: marker, missing numbers from zero, empty parts (DuckDB).
WITH f AS (
  SELECT path, length, regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS name
  FROM staged_files
), p AS (
  SELECT folder, CAST(substr(name, 6) AS HUGEINT) AS n, length FROM f WHERE regexp_full_match(name, 'part-[0-9]+')
), s AS (
  SELECT folder, count(DISTINCT n) AS parts, CAST(max(n) AS BIGINT) AS max_number,
         count(*) FILTER (WHERE length = 0) AS empty
  FROM p GROUP BY folder
), m AS (SELECT DISTINCT folder FROM f WHERE name = '_SUCCESS')
SELECT s.folder, s.parts, s.max_number, CAST(s.max_number + 1 - s.parts AS BIGINT) AS missing, s.empty,
       m.folder IS NOT NULL AS has_marker,
       CASE WHEN m.folder IS NOT NULL AND s.max_number + 1 - s.parts = 0 THEN 'complete' ELSE 'incomplete' END AS status
FROM s LEFT JOIN m USING (folder)

-- Staging folders' part files joined in part-number order (DuckDB).
WITH f AS (
  SELECT path, content, regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS name
  FROM staged_files
), p AS (
  SELECT folder, CAST(substr(name, 6) AS HUGEINT) AS n, path, content FROM f
  WHERE ends_with(folder, '.parts') AND regexp_full_match(name, 'part-[0-9]+')
)
SELECT folder, substr(folder, 1, length(folder) - 6) AS target, count(*) AS parts,
       CAST(sum(octet_length(content)) AS BIGINT) AS length, md5(list_reduce(list(content ORDER BY n, path), lambda x, y: x || y)) AS md5
FROM p GROUP BY folder

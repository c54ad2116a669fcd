-- Leftover staging and temporary folders (DuckDB).
WITH f AS (
  SELECT path, length, modified_at, regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) AS folder FROM staged_files
), l AS (
  SELECT CASE WHEN contains(path, '/_temporary/') THEN substr(path, 1, strpos(path, '/_temporary/') - 1) ELSE folder END AS area,
         CASE WHEN contains(path, '/_temporary/') THEN 'temporary' ELSE 'staging' END AS kind, length, modified_at
  FROM f WHERE contains(path, '/_temporary/') OR ends_with(folder, '.parts')
)
SELECT area, kind, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes, max(modified_at) AS newest FROM l GROUP BY area, kind

-- Part files of cluster folders, by name (DuckDB).
SELECT path, regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS name, length
FROM staged_files WHERE starts_with(regexp_extract(path, '[^/]*$'), 'part-')

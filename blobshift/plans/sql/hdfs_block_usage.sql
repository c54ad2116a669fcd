-- Files, bytes, blocks and replicated bytes per cluster folder (DuckDB).
SELECT regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) AS folder, count(*) AS files,
       CAST(sum(length) AS BIGINT) AS bytes,
       CAST(sum(CASE WHEN length = 0 THEN 0 ELSE (length + block_size - 1) // block_size END) AS BIGINT) AS blocks,
       CAST(sum(length * replication) AS BIGINT) AS raw_bytes
FROM staged_files GROUP BY 1

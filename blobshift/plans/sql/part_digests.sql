-- Latest fetched content cut into 1 KiB parts with MD5 (DuckDB).
WITH f AS (
  SELECT bucket, key, content, octet_length(content) AS n FROM object_bytes
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY fetched_at DESC) = 1
)
SELECT bucket, key, CAST(s // 1024 AS BIGINT) AS part_index, CAST(s AS BIGINT) AS part_start,
       CAST(least(1024, n - s) AS BIGINT) AS part_size,
       md5(content[s + 1 : s + least(1024, n - s)]) AS md5
FROM f, unnest(range(0, n, 1024)) AS t(s)
WHERE content IS NOT NULL AND n > 0

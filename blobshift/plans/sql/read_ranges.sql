-- Exact 4 KiB ranges of every fetched object (DuckDB).
WITH f AS (
  SELECT bucket, key, content, octet_length(content) AS n FROM object_bytes
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY fetched_at DESC) = 1
)
SELECT bucket, key, CAST(s // 4096 AS BIGINT) AS part_index, CAST(s AS BIGINT) AS part_start,
       CAST(least(4096, n - s) AS BIGINT) AS part_size, content[s + 1 : s + least(4096, n - s)] AS content
FROM f, unnest(range(0, n, 4096)) AS t(s) WHERE content IS NOT NULL AND n > 0

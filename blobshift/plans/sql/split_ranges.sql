-- Every current object cut into 64 MiB ranges (DuckDB).
WITH cur AS (
  SELECT bucket, key, size FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
)
SELECT bucket, key, CAST(s // 67108864 AS BIGINT) AS part_index, s AS part_start,
       CAST(least(67108864, size - s) AS BIGINT) AS part_size
FROM cur, unnest(range(0, size, 67108864)) AS t(s)
WHERE size > 0

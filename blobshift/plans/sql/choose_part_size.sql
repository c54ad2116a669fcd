-- Part size per object keeping uploads within 10,000 parts (DuckDB).
WITH cur AS (
  SELECT bucket, key, size FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
), c AS (
  SELECT bucket, key, size,
         greatest(67108864, CAST(ceil(size / (10000 * 1048576.0)) AS BIGINT) * 1048576) AS p
  FROM cur WHERE size > 0
)
SELECT bucket, key, size,
       CASE WHEN p < 2147483648 THEN p END AS part_size,
       CASE WHEN p < 2147483648 THEN CAST((size + p - 1) // p AS BIGINT) END AS parts
FROM c

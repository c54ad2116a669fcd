-- Groups of objects with identical latest content (DuckDB).
WITH f AS (
  SELECT bucket, key, md5(content) AS md5, CAST(octet_length(content) AS BIGINT) AS length
  FROM object_bytes WHERE content IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY fetched_at DESC) = 1
)
SELECT md5, length, count(*) AS copies, list_sort(list(bucket || '/' || key)) AS keys
FROM f GROUP BY md5, length HAVING count(*) >= 2

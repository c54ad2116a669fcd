-- Current listing without success markers (DuckDB).
SELECT bucket, key, size FROM object_listing
QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
  AND NOT ends_with(key, '_SUCCESS')

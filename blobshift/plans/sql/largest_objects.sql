-- Ten largest current objects per bucket (DuckDB).
WITH cur AS (
  SELECT bucket, key, size FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
)
SELECT bucket, CAST(rank AS INTEGER) AS rank, key, size FROM (
  SELECT bucket, key, size, row_number() OVER (PARTITION BY bucket ORDER BY size DESC, key) AS rank FROM cur
) WHERE rank <= 10

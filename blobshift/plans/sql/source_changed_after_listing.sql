-- Fetched bytes that disagree with the current listing (DuckDB).
WITH cur AS (
  SELECT bucket, key, size FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
), f AS (
  SELECT bucket, key, CAST(octet_length(content) AS BIGINT) AS len FROM object_bytes
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY fetched_at DESC) = 1
), s AS (
  SELECT f.bucket, f.key, c.size AS listed_size, f.len AS fetched_length,
         CASE WHEN f.len IS NULL THEN 'gone' WHEN c.key IS NULL THEN 'unlisted'
              WHEN f.len <> c.size THEN 'changed' END AS status
  FROM f LEFT JOIN cur c USING (bucket, key)
)
SELECT * FROM s WHERE status IS NOT NULL

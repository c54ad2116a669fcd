-- Consecutive listings of a key whose size or ETag changed (DuckDB).
WITH d AS (SELECT DISTINCT bucket, key, listed_at, size, etag FROM object_listing),
l AS (
  SELECT bucket, key, listed_at,
         lag(size) OVER w AS old_size, size AS new_size, lag(etag) OVER w AS old_etag, etag AS new_etag,
         lag(listed_at) OVER w AS prev
  FROM d WINDOW w AS (PARTITION BY bucket, key ORDER BY listed_at)
)
SELECT bucket, key, listed_at, old_size, new_size, old_etag, new_etag FROM l
WHERE prev IS NOT NULL AND (old_size IS DISTINCT FROM new_size OR old_etag IS DISTINCT FROM new_etag)

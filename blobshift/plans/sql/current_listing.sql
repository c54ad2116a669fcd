-- One current inventory row per object (DuckDB).
SELECT bucket, key, size, etag, last_modified, storage_class, listed_at,
       min(listed_at) OVER (PARTITION BY bucket, key) AS first_listed,
       count(DISTINCT listed_at) OVER (PARTITION BY bucket, key) AS times_listed
FROM object_listing
QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1

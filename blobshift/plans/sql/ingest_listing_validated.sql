-- Valid listing rows, each once (DuckDB).
SELECT DISTINCT bucket, key, size, etag, last_modified, listed_at, storage_class FROM object_listing
WHERE bucket <> '' AND key <> '' AND size >= 0 AND last_modified <= listed_at
  AND regexp_full_match(etag, '"[0-9a-f]{32}(-[1-9][0-9]*)?"')

-- Latest attempt of every part receipt, ETag normalised (DuckDB).
SELECT upload_id, part_number, bucket, key, part_size, lower(regexp_replace(etag, '(?s)^"(.*)"$', '\1')) AS etag,
       attempt, received_at
FROM upload_receipts
QUALIFY row_number() OVER (PARTITION BY upload_id, part_number ORDER BY attempt DESC, received_at DESC) = 1

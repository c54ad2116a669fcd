-- Ordered part receipts completing each upload (DuckDB).
WITH r AS (
  SELECT upload_id, part_number, bucket, key, part_size, lower(regexp_replace(etag, '(?s)^"(.*)"$', '\1')) AS etag
  FROM upload_receipts
  QUALIFY row_number() OVER (PARTITION BY upload_id, part_number ORDER BY attempt DESC, received_at DESC) = 1
)
SELECT upload_id, min(bucket) AS bucket, min(key) AS key, count(*) AS parts, CAST(sum(part_size) AS BIGINT) AS bytes,
       list({'part_number': part_number, 'etag': etag} ORDER BY part_number) AS receipts
FROM r GROUP BY upload_id

-- ETag of each completable multipart upload (DuckDB).
WITH r AS (
  SELECT upload_id, part_number, bucket, key, part_size, lower(regexp_replace(etag, '(?s)^"(.*)"$', '\1')) AS etag
  FROM upload_receipts
  QUALIFY row_number() OVER (PARTITION BY upload_id, part_number ORDER BY attempt DESC, received_at DESC) = 1
), s AS (
  SELECT upload_id, min(bucket) AS bucket, min(key) AS key, count(*) AS parts, max(part_number) AS max_part,
         count(*) FILTER (WHERE part_size < 5242880 AND part_number < (SELECT max(part_number) FROM r r2 WHERE r2.upload_id = r.upload_id)) AS small,
         bool_and(regexp_full_match(etag, '[0-9a-f]{32}')) AS all_hex,
         string_agg(etag, '' ORDER BY part_number) AS joined
  FROM r GROUP BY upload_id
)
SELECT upload_id, bucket, key, parts,
       CASE WHEN all_hex THEN md5(unhex(joined)) || '-' || parts END AS etag
FROM s WHERE max_part - parts = 0 AND max_part <= 10000 AND small = 0

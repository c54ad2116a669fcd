-- Can each multipart upload complete? (DuckDB)
WITH r AS (
  SELECT upload_id, part_number, part_size FROM upload_receipts
  QUALIFY row_number() OVER (PARTITION BY upload_id, part_number ORDER BY attempt DESC, received_at DESC) = 1
), s AS (
  SELECT upload_id, count(*) AS parts, CAST(max(part_number) AS BIGINT) AS max_part,
         CAST(max(part_number) - count(*) AS BIGINT) AS missing,
         count(*) FILTER (WHERE part_size < 5242880 AND part_number < (SELECT max(part_number) FROM r r2 WHERE r2.upload_id = r.upload_id)) AS small
  FROM r GROUP BY upload_id
)
SELECT *, CASE WHEN missing > 0 THEN 'gaps' WHEN max_part > 10000 THEN 'too_many_parts'
               WHEN small > 0 THEN 'part_too_small' ELSE 'complete' END AS status
FROM s

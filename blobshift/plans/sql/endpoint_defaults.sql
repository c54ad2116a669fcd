-- Blocks and raw bytes of each download by its filesystem's own defaults (DuckDB).
WITH req AS (
  SELECT *, regexp_extract(s3, '^s3://([^/]+)', 1) AS bucket,
         regexp_replace(regexp_replace(regexp_extract(s3, '(?s)^s3://[^/]+(.*)$', 1), '^/', ''), '/$', '') AS key,
         coalesce(part_size, 67108864) AS p, coalesce(block_size, 67108864) AS b
  FROM (SELECT *, CASE WHEN starts_with(src, 's3://') THEN src ELSE dst END AS s3 FROM transfer_requests)
  WHERE (regexp_full_match(src, '(?s)s3://[^/]+.*') AND regexp_full_match(dst, '(?s)hdfs://[^/]+.*')
      OR regexp_full_match(src, '(?s)hdfs://[^/]+.*') AND regexp_full_match(dst, '(?s)s3://[^/]+.*'))
    AND NOT regexp_matches(src, '(?s)^\s|\s$') AND NOT regexp_matches(dst, '(?s)^\s|\s$')
), ok AS (
  SELECT * FROM req WHERE key <> '' AND p > 0 AND p < 2147483648 AND b > 0 AND b < 2147483648 AND p % b = 0
), cur AS (
  SELECT bucket, key, size, storage_class FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
), down AS (SELECT * FROM ok WHERE starts_with(src, 's3://')),
members AS (
  SELECT d.request_id, c.size, c.storage_class, row_number() OVER (PARTITION BY d.request_id ORDER BY c.key) - 1 AS part_index
  FROM down d JOIN cur c ON c.bucket = d.bucket AND starts_with(c.key, d.key || '/') AND NOT ends_with(c.key, '_SUCCESS')
), single AS (
  SELECT d.request_id, c.size, c.storage_class FROM down d JOIN cur c ON c.bucket = d.bucket AND c.key = d.key
  WHERE d.request_id NOT IN (SELECT request_id FROM members)
), known AS (
  SELECT authority, default_block_size, replication FROM store_endpoints WHERE scheme = 'hdfs'
  QUALIFY row_number() OVER (PARTITION BY authority ORDER BY added_at DESC, endpoint_id DESC) = 1
), sized AS (
  SELECT d.request_id, d.concat, d.p, regexp_extract(d.dst, '^[^:]*://([^/]+)', 1) AS authority,
         coalesce(d.block_size, CASE WHEN k.default_block_size > 0 THEN k.default_block_size END, 67108864) AS b,
         CASE WHEN k.replication > 0 THEN k.replication END AS replication
  FROM down d LEFT JOIN known k ON k.authority = regexp_extract(d.dst, '^[^:]*://([^/]+)', 1)
), files AS (
  SELECT request_id, size, (size // p) * ((p + b - 1) // b) + ((size % p) + b - 1) // b AS apart, (size + b - 1) // b AS joined
  FROM single JOIN sized USING (request_id)
  UNION ALL
  SELECT request_id, sum(size), sum((size + b - 1) // b), (sum(size) + any_value(b) - 1) // any_value(b)
  FROM members JOIN sized USING (request_id) GROUP BY request_id
)
SELECT request_id, authority, CAST(b AS BIGINT) AS block_size, CAST(replication AS INT) AS replication, CAST(size AS BIGINT) AS bytes,
       CAST(CASE WHEN concat THEN joined ELSE apart END AS BIGINT) AS blocks, CAST(size * replication AS BIGINT) AS raw_bytes
FROM files JOIN sized USING (request_id)

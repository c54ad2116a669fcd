-- Validation and routing of every transfer request (DuckDB).
WITH u AS (
  SELECT request_id, src, dst, concat,
         coalesce(part_size, 67108864) AS p, coalesce(block_size, 67108864) AS b,
         coalesce(regexp_full_match(src, '(?s)[A-Za-z][A-Za-z0-9+.\-]*://[^/]+.*') AND NOT regexp_matches(src, '(?s)^\s|\s$'), false) AS src_ok,
         coalesce(regexp_full_match(dst, '(?s)[A-Za-z][A-Za-z0-9+.\-]*://[^/]+.*') AND NOT regexp_matches(dst, '(?s)^\s|\s$'), false) AS dst_ok,
         regexp_extract(src, '^([^:]*)://', 1) AS ss, regexp_extract(dst, '^([^:]*)://', 1) AS ds
  FROM transfer_requests
), d AS (
  SELECT *, CASE WHEN ss = 's3' AND ds = 'hdfs' THEN 'download' WHEN ss = 'hdfs' AND ds = 's3' THEN 'upload' END AS dir0,
         CASE WHEN ss = 's3' THEN src ELSE dst END AS s3url,
         CASE WHEN ss = 's3' THEN dst ELSE src END AS fsurl
  FROM u
), k AS (
  SELECT *, regexp_extract(s3url, '(?s)^[^:]*://([^/]+)', 1) AS bkt,
         regexp_replace(regexp_replace(regexp_extract(s3url, '(?s)^[^:]*://[^/]+(.*)$', 1), '^/', ''), '/$', '') AS k0
  FROM d
), e AS (
  SELECT *, CASE WHEN NOT (src_ok AND dst_ok) THEN 'bad_url'
                 WHEN dir0 IS NULL THEN 'unsupported_schemes'
                 WHEN k0 = '' THEN 'missing_key'
                 WHEN NOT (p > 0 AND p < 2147483648 AND b > 0 AND b < 2147483648) THEN 'bad_size'
                 WHEN p % b <> 0 THEN 'not_multiple' END AS error
  FROM k
)
SELECT request_id,
       CASE WHEN error IS NULL THEN dir0 END AS direction,
       CASE WHEN error IS NULL THEN bkt END AS bucket,
       CASE WHEN error IS NULL THEN k0 END AS key,
       CASE WHEN error IS NULL THEN fsurl END AS fs_url,
       CASE WHEN error IS NULL THEN p END AS part_size,
       CASE WHEN error IS NULL THEN b END AS block_size,
       CASE WHEN error IS NULL AND dir0 = 'download' AND concat THEN fsurl || '.parts' END AS staging_url,
       error
FROM e

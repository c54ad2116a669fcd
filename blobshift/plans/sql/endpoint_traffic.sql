-- Requests and bytes per store endpoint, registered or not (DuckDB).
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
), acc AS (SELECT request_id, src, dst FROM e WHERE error IS NULL
), ev AS (SELECT * FROM task_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1
), copied AS (SELECT request_id, sum(bytes) AS b FROM ev WHERE kind = 'task_end' AND bytes IS NOT NULL GROUP BY request_id
), sides AS (
  SELECT request_id, 'source' AS role, regexp_extract(src, '^([^:]*)://', 1) AS scheme,
         regexp_extract(src, '(?s)^[^:]*://([^/]+)', 1) AS authority FROM acc
  UNION ALL
  SELECT request_id, 'destination', regexp_extract(dst, '^([^:]*)://', 1), regexp_extract(dst, '(?s)^[^:]*://([^/]+)', 1) FROM acc
), t AS (
  SELECT scheme, authority, count(*) FILTER (WHERE role = 'source') AS s, count(*) FILTER (WHERE role = 'destination') AS d,
         coalesce(sum(c.b), 0) AS b
  FROM sides LEFT JOIN copied c USING (request_id) GROUP BY scheme, authority
)
SELECT coalesce(t.scheme, k.scheme) || '://' || coalesce(t.authority, k.authority) AS endpoint,
       coalesce(t.scheme, k.scheme) AS scheme, coalesce(t.authority, k.authority) AS authority,
       k.scheme IS NOT NULL AS registered, CAST(coalesce(t.s, 0) AS BIGINT) AS requests_as_source,
       CAST(coalesce(t.d, 0) AS BIGINT) AS requests_as_destination, CAST(coalesce(t.b, 0) AS BIGINT) AS bytes_copied
FROM t FULL OUTER JOIN store_endpoints k ON k.scheme = t.scheme AND k.authority = t.authority

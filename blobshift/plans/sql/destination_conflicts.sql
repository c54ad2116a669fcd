-- Requests whose destinations coincide or lie inside one another, compared pair by pair (DuckDB).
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
), r AS (SELECT *, regexp_replace(dst, '/$', '') AS place FROM ok)
SELECT x.request_id, x.place,
       count(*) FILTER (y.place = x.place AND NOT (y.src = x.src AND y.dst = x.dst AND y.concat = x.concat AND y.p = x.p AND y.b = x.b)) AS same,
       count(*) FILTER (starts_with(x.place, y.place || '/')) AS above,
       count(*) FILTER (starts_with(y.place, x.place || '/')) AS below
FROM r x JOIN r y ON x.request_id <> y.request_id
GROUP BY x.request_id, x.place HAVING same + above + below > 0

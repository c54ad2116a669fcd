-- Every current object, and its copy where the latest fetched content has the listed length.
WITH current AS (
  SELECT bucket, key, max(listed_at) AS listed_at, arg_max(size, listed_at) AS size
  FROM object_listing
  WHERE NOT ends_with(key, '_SUCCESS')
  GROUP BY bucket, key
),
fetched AS (
  SELECT bucket, key, content
  FROM object_bytes
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY fetched_at DESC) = 1
)
SELECT c.bucket, c.key, c.listed_at,
       CASE WHEN octet_length(f.content) = c.size THEN 'copied' ELSE 'pending' END AS status,
       CASE WHEN octet_length(f.content) = c.size THEN c.size END AS length,
       CASE WHEN octet_length(f.content) = c.size THEN md5(f.content) END AS md5
FROM current c LEFT JOIN fetched f USING (bucket, key)

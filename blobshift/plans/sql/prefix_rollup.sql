-- Objects and bytes per directory level of each bucket (DuckDB).
WITH cur AS (
  SELECT bucket, key, size FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
), parts AS (
  SELECT bucket, size, string_split(key, '/') AS segs FROM cur
), pre AS (
  SELECT bucket, size, '' AS prefix FROM parts
  UNION ALL
  SELECT bucket, size, array_to_string(segs[1:i], '/') AS prefix
  FROM parts, range(1, len(segs)) AS t(i) WHERE array_to_string(segs[1:i], '/') <> ''
)
SELECT bucket, prefix, count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes FROM pre GROUP BY bucket, prefix

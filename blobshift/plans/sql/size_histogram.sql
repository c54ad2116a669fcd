-- Objects and bytes per power-of-two size class (DuckDB).
WITH cur AS (
  SELECT bucket, key, size FROM object_listing
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY listed_at DESC) = 1
), k AS (
  SELECT bucket, size, CAST(floor(log2(greatest(size, 1))) AS INTEGER) AS k0 FROM cur
)
SELECT bucket,
       CAST(CASE WHEN size = 0 THEN -1
                 WHEN (CAST(1 AS HUGEINT) << k0) > size THEN k0 - 1
                 WHEN (CAST(1 AS HUGEINT) << (k0 + 1)) <= size THEN k0 + 1
                 ELSE k0 END AS INTEGER) AS size_class,
       count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes
FROM k GROUP BY ALL

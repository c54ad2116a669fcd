-- Resubmitted requests linked to the first identical request (DuckDB).
WITH g AS (
  SELECT request_id, submitted_at,
         first_value(request_id) OVER w AS first_request_id,
         first_value(submitted_at) OVER w AS first_at
  FROM transfer_requests
  WINDOW w AS (PARTITION BY src, dst, concat, coalesce(part_size, 67108864), coalesce(block_size, 67108864)
               ORDER BY submitted_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT request_id, first_request_id,
       CAST(floor((epoch_us(submitted_at) - epoch_us(first_at)) / 1000000) AS BIGINT) AS seconds_after
FROM g WHERE request_id <> first_request_id

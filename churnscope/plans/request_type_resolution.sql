WITH fsr AS (
  SELECT DISTINCT request_id, customer_id, open_time, closed_time, request_type, csr_id,
    CAST(open_time AS DATE) AS open_date, CAST(closed_time AS DATE) AS closed_date
  FROM support_requests
)
SELECT request_type, count(*) AS requests, count(*)::DOUBLE / sum(count(*)) OVER () AS share,
  avg((epoch_us(closed_time) - epoch_us(open_time)) / 3600000000.0) AS avg_hours_to_close
FROM fsr GROUP BY request_type

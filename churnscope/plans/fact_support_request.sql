WITH fsr AS (
  SELECT DISTINCT request_id, customer_id, open_time, closed_time, request_type, csr_id,
    CAST(open_time AS DATE) AS open_date, CAST(closed_time AS DATE) AS closed_date
  FROM support_requests
)
SELECT * FROM fsr

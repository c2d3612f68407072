WITH fsr AS (
  SELECT DISTINCT request_id, customer_id, open_time, closed_time, request_type, csr_id,
    CAST(open_time AS DATE) AS open_date, CAST(closed_time AS DATE) AS closed_date
  FROM support_requests
),
d AS (SELECT DISTINCT csr_id, csr_name, employment_type FROM customer_service_rep),
t AS (
  SELECT d.employment_type, count(DISTINCT d.csr_id) AS csr_count,
    (SELECT count(*) FROM fsr f WHERE f.csr_id IN (SELECT csr_id FROM d d2 WHERE d2.employment_type = d.employment_type))
      AS requests
  FROM d GROUP BY d.employment_type
)
SELECT employment_type, csr_count, requests, requests::DOUBLE / sum(requests) OVER () AS share,
  requests::DOUBLE / csr_count AS requests_per_csr FROM t

WITH fsr AS (
  SELECT DISTINCT request_id, customer_id, open_time, closed_time, request_type, csr_id,
    CAST(open_time AS DATE) AS open_date, CAST(closed_time AS DATE) AS closed_date
  FROM support_requests
),
d AS (SELECT csr_id, min(csr_name) AS csr_name, min(employment_type) AS employment_type
      FROM (SELECT DISTINCT * FROM customer_service_rep) GROUP BY csr_id),
m AS (SELECT csr_id, request_type, (epoch_us(closed_time) - epoch_us(open_time)) / 60000000.0 AS minutes FROM fsr)
SELECT 'csr' AS grain, m.csr_id, CAST(NULL AS VARCHAR) AS request_type, d.csr_name, d.employment_type,
  count(*) AS requests, avg(minutes) AS avg_minutes_to_close
FROM m LEFT JOIN d ON d.csr_id = m.csr_id GROUP BY m.csr_id, d.csr_name, d.employment_type
UNION ALL
SELECT 'csr_type', m.csr_id, m.request_type, d.csr_name, d.employment_type, count(*), avg(minutes)
FROM m LEFT JOIN d ON d.csr_id = m.csr_id GROUP BY m.csr_id, m.request_type, d.csr_name, d.employment_type

WITH enr AS (
  SELECT r.request_id, r.customer_id, r.csr_id, r.request_type, r.open_time, r.closed_time,
    CAST(r.open_time AS DATE) AS request_date,
    CAST(round((epoch_us(r.closed_time) - epoch_us(r.open_time)) / 60000000.0, 2) AS DECIMAL(18,2)) AS resolution_minutes,
    CASE WHEN c.date_of_birth IS NULL OR CAST(r.open_time AS DATE) IS NULL THEN NULL WHEN CAST(r.open_time AS DATE) >= c.date_of_birth THEN year(CAST(r.open_time AS DATE)) - year(c.date_of_birth) - CASE WHEN month(CAST(r.open_time AS DATE)) * 100 + day(CAST(r.open_time AS DATE)) < month(c.date_of_birth) * 100 + day(c.date_of_birth) THEN 1 ELSE 0 END ELSE -(year(c.date_of_birth) - year(CAST(r.open_time AS DATE)) - CASE WHEN month(c.date_of_birth) * 100 + day(c.date_of_birth) < month(CAST(r.open_time AS DATE)) * 100 + day(CAST(r.open_time AS DATE)) THEN 1 ELSE 0 END) END AS age_at_request
  FROM (SELECT DISTINCT * FROM support_requests) r
  JOIN customers c ON c.customer_id = r.customer_id
),
act AS (
  SELECT e.request_id, count(s.subscription_id) AS n, count(DISTINCT s.phone_id) AS p,
         min(s.subscription_id) AS only_id
  FROM enr e
  LEFT JOIN subscriptions s
    ON s.customer_id = e.customer_id AND e.request_date BETWEEN s.start_date AND s.end_date
  GROUP BY e.request_id
)
SELECT request_id, CAST(n AS INTEGER) AS active_subscription_count, CAST(p AS INTEGER) AS active_phone_count FROM act

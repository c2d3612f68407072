WITH crs AS (
  SELECT c.customer_id, CAST(coalesce(r.n, 0) AS INTEGER) AS request_count, r.first_t AS first_request_time,
    r.last_t AS last_request_time,
    CASE WHEN coalesce(r.n, 0) = 0 THEN 'Never Contacted Support' WHEN r.n = 1 THEN 'One-time Support Customer'
         ELSE 'Repeat Support Customer' END AS support_customer_status,
    CASE WHEN coalesce(r.n, 0) = 0 THEN '0' WHEN r.n = 1 THEN '1' WHEN r.n <= 3 THEN '2-3' ELSE '4+' END
      AS request_frequency_group,
    coalesce(r.n, 0) > 0 AS has_contacted_support_flag, coalesce(r.n, 0) > 1 AS repeat_support_flag
  FROM customers c
  LEFT JOIN (SELECT customer_id, count(*) AS n, min(open_time) AS first_t, max(open_time) AS last_t
             FROM (SELECT DISTINCT * FROM support_requests) GROUP BY customer_id) r ON r.customer_id = c.customer_id
)
SELECT * FROM crs

WITH fsp AS (
  SELECT s.subscription_id, p.payment_id, s.customer_id, s.phone_id, s.plan_id, s.start_date, s.end_date,
         p.payment_date, p.payment_method, p.amount
  FROM (SELECT DISTINCT * FROM subscriptions) s
  LEFT JOIN (SELECT DISTINCT * FROM payments) p ON p.subscription_id = s.subscription_id
)
SELECT 'customer' AS level, customer_id AS entity_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue,
  count(DISTINCT subscription_id) AS periods,
  count(DISTINCT subscription_id) FILTER (WHERE payment_id IS NOT NULL) AS paid_periods FROM fsp GROUP BY customer_id
UNION ALL SELECT 'phone', phone_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)), count(DISTINCT subscription_id),
  count(DISTINCT subscription_id) FILTER (WHERE payment_id IS NOT NULL) FROM fsp GROUP BY phone_id
UNION ALL SELECT 'plan', plan_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)), count(DISTINCT subscription_id),
  count(DISTINCT subscription_id) FILTER (WHERE payment_id IS NOT NULL) FROM fsp GROUP BY plan_id

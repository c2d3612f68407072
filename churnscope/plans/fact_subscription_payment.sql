WITH fsp AS (
  SELECT s.subscription_id, p.payment_id, s.customer_id, s.phone_id, s.plan_id, s.start_date, s.end_date,
         p.payment_date, p.payment_method, p.amount
  FROM (SELECT DISTINCT * FROM subscriptions) s
  LEFT JOIN (SELECT DISTINCT * FROM payments) p ON p.subscription_id = s.subscription_id
)
SELECT * FROM fsp

WITH fsp AS (
  SELECT s.subscription_id, p.payment_id, s.customer_id, s.phone_id, s.plan_id, s.start_date, s.end_date,
         p.payment_date, p.payment_method, p.amount
  FROM (SELECT DISTINCT * FROM subscriptions) s
  LEFT JOIN (SELECT DISTINCT * FROM payments) p ON p.subscription_id = s.subscription_id
),
pp AS (
  SELECT d.plan_id, d.plan_name,
    (SELECT count(DISTINCT f.subscription_id) FROM fsp f WHERE f.plan_id = d.plan_id AND year(f.start_date) = 2024)
      AS subscriptions_started,
    CAST(coalesce((SELECT sum(f.amount) FROM fsp f WHERE f.plan_id = d.plan_id AND year(f.payment_date) = 2024), 0)
      AS DECIMAL(20,2)) AS revenue
  FROM (SELECT DISTINCT plan_id, plan_name FROM plans) d
)
SELECT plan_id, plan_name, subscriptions_started, revenue,
  CAST(rank() OVER (ORDER BY subscriptions_started DESC) AS INTEGER) AS popularity_rank,
  CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM pp

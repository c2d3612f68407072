WITH per_period AS (
  SELECT s.subscription_id, s.plan_id, s.start_date, sum(p.amount) AS paid, count(p.payment_id) AS n_payments
  FROM (SELECT DISTINCT * FROM subscriptions) s
  LEFT JOIN (SELECT DISTINCT * FROM payments) p ON p.subscription_id = s.subscription_id
  GROUP BY s.subscription_id, s.plan_id, s.start_date
),
priced AS (
  SELECT pp.*, pl.price, pl.price IS NOT NULL AS is_priced, coalesce(pp.paid, 0) AS paid0
  FROM per_period pp LEFT JOIN (SELECT DISTINCT plan_id, price FROM plans) pl ON pl.plan_id = pp.plan_id
)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month,
  count(*) AS periods,
  count(*) FILTER (WHERE is_priced) AS priced_periods,
  CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS revenue_owed,
  CAST(coalesce(sum(paid0) FILTER (WHERE is_priced), 0) AS DECIMAL(20,2)) AS revenue_received,
  count(*) FILTER (WHERE is_priced AND n_payments = 0) AS unpaid_periods,
  count(*) FILTER (WHERE is_priced AND n_payments > 0 AND paid0 < price) AS underpaid_periods,
  count(*) FILTER (WHERE is_priced AND paid0 > price) AS overpaid_periods,
  CAST(coalesce(sum(price), 0) - coalesce(sum(paid0) FILTER (WHERE is_priced), 0) AS DECIMAL(20,2)) AS shortfall
FROM priced
GROUP BY 1

WITH fsp AS (
  SELECT s.subscription_id, p.payment_id, s.customer_id, s.phone_id, s.plan_id, s.start_date, s.end_date,
         p.payment_date, p.payment_method, p.amount
  FROM (SELECT DISTINCT * FROM subscriptions) s
  LEFT JOIN (SELECT DISTINCT * FROM payments) p ON p.subscription_id = s.subscription_id
),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS year_month
  FROM range(DATE '2021-12-25', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
),
per AS (SELECT DISTINCT subscription_id, start_date, end_date FROM fsp)
SELECT m.year_month,
  (SELECT count(*) FROM per WHERE date_trunc('month', start_date) = m.year_month) AS starts,
  (SELECT count(*) FROM per WHERE date_trunc('month', end_date) = m.year_month) AS ends,
  (SELECT count(*) FROM per WHERE date_trunc('month', start_date) = m.year_month)
  - (SELECT count(*) FROM per WHERE date_trunc('month', end_date) = m.year_month) AS net_change
FROM months m

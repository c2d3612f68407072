-- Day by day: what each payment has earned by the end of each day of its period, and the day's share of it.
WITH paid AS (
  SELECT p.payment_id, s.subscription_id, p.payment_date, CAST(p.amount * 100 AS BIGINT) AS c, s.start_date AS a,
         greatest(s.start_date, s.end_date) AS b
  FROM subscriptions s JOIN (SELECT DISTINCT * FROM payments) p USING (subscription_id)
),
days AS (
  SELECT c, a, b, a + CAST(k AS INTEGER) AS d, k, b - a + 1 AS n FROM paid, LATERAL (SELECT unnest(range(b - a + 1)) AS k)
),
daily AS (
  SELECT date_trunc('month', d) AS month,
         sign(c) * ((2 * abs(c) * (k + 1) + n) // (2 * n) - (2 * abs(c) * k + n) // (2 * n)) AS e
  FROM days
),
months AS (
  SELECT CAST(m AS DATE) AS month FROM (
    SELECT unnest(generate_series(
      least((SELECT min(date_trunc('month', payment_date)) FROM paid), (SELECT min(month) FROM daily)),
      greatest((SELECT max(date_trunc('month', payment_date)) FROM paid), (SELECT max(month) FROM daily)),
      INTERVAL 1 MONTH)) AS m)
),
sums AS (
  SELECT month, coalesce((SELECT sum(c) FROM paid WHERE date_trunc('month', payment_date) = month), 0) AS r,
         coalesce((SELECT sum(e) FROM daily WHERE daily.month = months.month), 0) AS e
  FROM months
)
SELECT month, CAST(r / 100 AS DECIMAL(20,2)) AS received, CAST(e / 100 AS DECIMAL(20,2)) AS earned,
       CAST((SELECT sum(x.r - x.e) FROM sums x WHERE x.month <= sums.month) / 100 AS DECIMAL(20,2)) AS deferred_balance
FROM sums

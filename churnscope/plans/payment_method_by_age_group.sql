WITH fsp AS (
  SELECT s.subscription_id, p.payment_id, s.customer_id, s.phone_id, s.plan_id, s.start_date, s.end_date,
         p.payment_date, p.payment_method, p.amount
  FROM (SELECT DISTINCT * FROM subscriptions) s
  LEFT JOIN (SELECT DISTINCT * FROM payments) p ON p.subscription_id = s.subscription_id
),
paid AS (
  SELECT f.payment_method, CASE WHEN CASE WHEN c.date_of_birth IS NULL OR f.payment_date IS NULL THEN NULL WHEN f.payment_date >= c.date_of_birth THEN year(f.payment_date) - year(c.date_of_birth) - CASE WHEN month(f.payment_date) * 100 + day(f.payment_date) < month(c.date_of_birth) * 100 + day(c.date_of_birth) THEN 1 ELSE 0 END ELSE -(year(c.date_of_birth) - year(f.payment_date) - CASE WHEN month(c.date_of_birth) * 100 + day(c.date_of_birth) < month(f.payment_date) * 100 + day(f.payment_date) THEN 1 ELSE 0 END) END IS NULL THEN 'Unknown' WHEN CASE WHEN c.date_of_birth IS NULL OR f.payment_date IS NULL THEN NULL WHEN f.payment_date >= c.date_of_birth THEN year(f.payment_date) - year(c.date_of_birth) - CASE WHEN month(f.payment_date) * 100 + day(f.payment_date) < month(c.date_of_birth) * 100 + day(c.date_of_birth) THEN 1 ELSE 0 END ELSE -(year(c.date_of_birth) - year(f.payment_date) - CASE WHEN month(c.date_of_birth) * 100 + day(c.date_of_birth) < month(f.payment_date) * 100 + day(f.payment_date) THEN 1 ELSE 0 END) END < 18 THEN 'Under 18' WHEN CASE WHEN c.date_of_birth IS NULL OR f.payment_date IS NULL THEN NULL WHEN f.payment_date >= c.date_of_birth THEN year(f.payment_date) - year(c.date_of_birth) - CASE WHEN month(f.payment_date) * 100 + day(f.payment_date) < month(c.date_of_birth) * 100 + day(c.date_of_birth) THEN 1 ELSE 0 END ELSE -(year(c.date_of_birth) - year(f.payment_date) - CASE WHEN month(c.date_of_birth) * 100 + day(c.date_of_birth) < month(f.payment_date) * 100 + day(f.payment_date) THEN 1 ELSE 0 END) END < 25 THEN '18-24' WHEN CASE WHEN c.date_of_birth IS NULL OR f.payment_date IS NULL THEN NULL WHEN f.payment_date >= c.date_of_birth THEN year(f.payment_date) - year(c.date_of_birth) - CASE WHEN month(f.payment_date) * 100 + day(f.payment_date) < month(c.date_of_birth) * 100 + day(c.date_of_birth) THEN 1 ELSE 0 END ELSE -(year(c.date_of_birth) - year(f.payment_date) - CASE WHEN month(c.date_of_birth) * 100 + day(c.date_of_birth) < month(f.payment_date) * 100 + day(f.payment_date) THEN 1 ELSE 0 END) END < 35 THEN '25-34' WHEN CASE WHEN c.date_of_birth IS NULL OR f.payment_date IS NULL THEN NULL WHEN f.payment_date >= c.date_of_birth THEN year(f.payment_date) - year(c.date_of_birth) - CASE WHEN month(f.payment_date) * 100 + day(f.payment_date) < month(c.date_of_birth) * 100 + day(c.date_of_birth) THEN 1 ELSE 0 END ELSE -(year(c.date_of_birth) - year(f.payment_date) - CASE WHEN month(c.date_of_birth) * 100 + day(c.date_of_birth) < month(f.payment_date) * 100 + day(f.payment_date) THEN 1 ELSE 0 END) END < 45 THEN '35-44' WHEN CASE WHEN c.date_of_birth IS NULL OR f.payment_date IS NULL THEN NULL WHEN f.payment_date >= c.date_of_birth THEN year(f.payment_date) - year(c.date_of_birth) - CASE WHEN month(f.payment_date) * 100 + day(f.payment_date) < month(c.date_of_birth) * 100 + day(c.date_of_birth) THEN 1 ELSE 0 END ELSE -(year(c.date_of_birth) - year(f.payment_date) - CASE WHEN month(c.date_of_birth) * 100 + day(c.date_of_birth) < month(f.payment_date) * 100 + day(f.payment_date) THEN 1 ELSE 0 END) END < 55 THEN '45-54' WHEN CASE WHEN c.date_of_birth IS NULL OR f.payment_date IS NULL THEN NULL WHEN f.payment_date >= c.date_of_birth THEN year(f.payment_date) - year(c.date_of_birth) - CASE WHEN month(f.payment_date) * 100 + day(f.payment_date) < month(c.date_of_birth) * 100 + day(c.date_of_birth) THEN 1 ELSE 0 END ELSE -(year(c.date_of_birth) - year(f.payment_date) - CASE WHEN month(c.date_of_birth) * 100 + day(c.date_of_birth) < month(f.payment_date) * 100 + day(f.payment_date) THEN 1 ELSE 0 END) END < 65 THEN '55-64' ELSE '65+' END AS age_group
  FROM fsp f LEFT JOIN customers c ON c.customer_id = f.customer_id
  WHERE f.payment_id IS NOT NULL AND year(f.payment_date) = 2024
),
g AS (SELECT age_group, payment_method, count(*) AS payments FROM paid GROUP BY 1, 2)
SELECT age_group, payment_method, payments, payments::DOUBLE / sum(payments) OVER (PARTITION BY age_group) AS share,
  CAST(1 + (SELECT count(*) FROM g g2 WHERE g2.age_group = g.age_group AND g2.payments > g.payments) AS INTEGER)
    AS preference_rank
FROM g

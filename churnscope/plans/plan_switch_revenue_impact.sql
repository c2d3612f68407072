WITH b AS (
  SELECT greatest(
    coalesce((SELECT max(start_date) FROM subscriptions), DATE '1900-01-01'),
    coalesce((SELECT max(payment_date) FROM payments), DATE '1900-01-01'),
    coalesce((SELECT max(CAST(open_time AS DATE)) FROM support_requests), DATE '1900-01-01')) AS data_end_date
),
rp AS (
  SELECT DISTINCT plan_id,
    CASE plan_name WHEN 'Basic28' THEN 1 WHEN 'Basic365' THEN 2 WHEN 'DataPlus28' THEN 3
                   WHEN 'DataPlus365' THEN 4 WHEN 'Unlimited28' THEN 5 WHEN 'Unlimited365' THEN 6 END AS plan_rank
  FROM plans
),
base AS (
  SELECT s.subscription_id, s.phone_id, s.plan_id, s.start_date,
         row_number() OVER (PARTITION BY s.phone_id ORDER BY s.start_date, s.end_date, s.subscription_id) AS rn
  FROM subscriptions s
  JOIN phone_number ph ON ph.phone_id = s.phone_id
  JOIN plans pl ON pl.plan_id = s.plan_id
),
moves AS (
  SELECT a.subscription_id AS move_id, a.phone_id, n.start_date AS move_date,
    CASE WHEN nr.plan_rank > cr.plan_rank THEN 'Upgrade'
         WHEN nr.plan_rank < cr.plan_rank THEN 'Downgrade'
         ELSE 'Changed Plan - Unclassified' END AS plan_change_status
  FROM base a
  JOIN base n ON n.phone_id = a.phone_id AND n.rn = a.rn + 1
  LEFT JOIN rp cr ON cr.plan_id = a.plan_id
  LEFT JOIN rp nr ON nr.plan_id = n.plan_id
  WHERE n.plan_id <> a.plan_id
),
rev AS (
  SELECT s.phone_id, p.payment_date, p.amount
  FROM (SELECT DISTINCT * FROM subscriptions) s
  JOIN (SELECT DISTINCT * FROM payments) p ON p.subscription_id = s.subscription_id
),
per_move AS (
  SELECT m.plan_change_status,
    m.move_date + 89 <= (SELECT data_end_date FROM b) AS judged,
    coalesce((SELECT sum(amount) FROM rev
              WHERE rev.phone_id = m.phone_id
                AND rev.payment_date BETWEEN m.move_date - 90 AND m.move_date - 1), 0) AS before,
    coalesce((SELECT sum(amount) FROM rev
              WHERE rev.phone_id = m.phone_id
                AND rev.payment_date BETWEEN m.move_date AND m.move_date + 89), 0) AS after
  FROM moves m
)
SELECT plan_change_status,
  count(*) AS moves,
  count(*) FILTER (WHERE judged) AS judged_moves,
  coalesce(sum(before) FILTER (WHERE judged), 0) AS revenue_before,
  coalesce(sum(after) FILTER (WHERE judged), 0) AS revenue_after,
  avg(CAST(before AS DOUBLE)) FILTER (WHERE judged) AS avg_revenue_before,
  avg(CAST(after AS DOUBLE)) FILTER (WHERE judged) AS avg_revenue_after,
  avg(CAST(after - before AS DOUBLE)) FILTER (WHERE judged) AS avg_revenue_change
FROM per_move
GROUP BY plan_change_status

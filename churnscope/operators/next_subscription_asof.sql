WITH ks AS (
  SELECT s.* FROM subscriptions s WHERE s.plan_id IN (SELECT plan_id FROM plans)
),
nxt AS (
  SELECT s.subscription_id, s.phone_id, n.subscription_id AS next_subscription_id, n.plan_id AS next_plan_id,
         n.start_date AS next_start, n.end_date AS next_end
  FROM ks s
  LEFT JOIN LATERAL (
    SELECT k.subscription_id, k.plan_id, k.start_date, k.end_date FROM ks k
    WHERE k.phone_id = s.phone_id AND k.start_date > s.start_date
    ORDER BY k.start_date, k.subscription_id LIMIT 1
  ) n ON true
)
SELECT subscription_id, phone_id, next_subscription_id, next_plan_id, next_start AS next_subscription_start_date, next_end AS next_subscription_end_date FROM nxt

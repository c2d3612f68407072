WITH se AS (
  SELECT s.subscription_id, s.phone_id, s.start_date, s.end_date FROM subscriptions s
  WHERE s.phone_id IN (SELECT phone_id FROM phone_number) AND s.plan_id IN (SELECT plan_id FROM plans)
), si AS (
  SELECT s.subscription_id, s.phone_id, s.start_date, s.end_date FROM subscriptions s
  WHERE s.plan_id IN (SELECT plan_id FROM plans)
)
SELECT 'start_end_id' AS ordering, subscription_id, phone_id,
  lag(subscription_id) OVER w AS previous_subscription_id, lag(end_date) OVER w AS previous_end_date,
  lead(subscription_id) OVER w AS next_subscription_id, lead(start_date) OVER w AS next_start_date
FROM se WINDOW w AS (PARTITION BY phone_id ORDER BY start_date, end_date, subscription_id)
UNION ALL
SELECT 'start_id' AS ordering, subscription_id, phone_id,
  lag(subscription_id) OVER w AS previous_subscription_id, lag(end_date) OVER w AS previous_end_date,
  lead(subscription_id) OVER w AS next_subscription_id, lead(start_date) OVER w AS next_start_date
FROM si WINDOW w AS (PARTITION BY phone_id ORDER BY start_date, subscription_id)

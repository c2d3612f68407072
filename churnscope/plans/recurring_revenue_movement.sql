-- Each phone's plan on each month end, and a comparison of every two month ends that follow each other.
WITH periods AS (
  SELECT s.*, pl.price::DOUBLE / pl.plan_duration AS rate FROM subscriptions s
  JOIN plans pl USING (plan_id) WHERE s.phone_id IN (SELECT phone_id FROM phone_number)
),
boundary AS (
  SELECT greatest((SELECT max(start_date) FROM subscriptions), (SELECT max(payment_date) FROM payments),
                  (SELECT max(CAST(open_time AS DATE)) FROM support_requests)) AS day
),
ends AS (
  SELECT last_day(CAST(m AS DATE)) AS e FROM (SELECT unnest(generate_series(
    (SELECT min(date_trunc('month', start_date)) FROM periods), (SELECT day FROM boundary), INTERVAL 1 MONTH)) AS m)
  WHERE last_day(CAST(m AS DATE)) <= (SELECT day FROM boundary)
),
held AS (
  SELECT e, phone_id, arg_max(rate, (start_date, subscription_id)) AS rate
  FROM ends JOIN periods ON e BETWEEN start_date AND end_date GROUP BY ALL
),
firsts AS (SELECT phone_id, min(e) AS first_end FROM held GROUP BY 1),
both_ends AS (
  SELECT coalesce(n.e, last_day(o.e + 1)) AS month_end, coalesce(n.phone_id, o.phone_id) AS phone_id, o.rate AS old, n.rate AS new
  FROM held n FULL JOIN held o ON o.phone_id = n.phone_id AND last_day(o.e + 1) = n.e
)
SELECT month_end,
  CASE WHEN new IS NULL THEN 'Lost' WHEN month_end = first_end THEN 'New' WHEN old IS NULL THEN 'Returned'
       WHEN new > old THEN 'Increased' WHEN new < old THEN 'Decreased' ELSE 'Unchanged' END AS movement,
  count(*) AS phones, sum(coalesce(old, 0)) AS revenue_before, sum(coalesce(new, 0)) AS revenue_after
FROM both_ends JOIN firsts USING (phone_id) WHERE month_end <= (SELECT max(e) FROM ends) GROUP BY 1, 2

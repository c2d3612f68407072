WITH dc AS (SELECT customer_id AS k FROM customers WHERE registration_date < DATE '2022-04-01'),
dp AS (SELECT plan_id AS k FROM plans WHERE plan_id = 'PLF028'),
rph AS (SELECT DISTINCT phone_id AS k FROM phone_number WHERE customer_id IN (SELECT k FROM dc)),
rsub AS (SELECT DISTINCT subscription_id AS k FROM subscriptions
         WHERE customer_id IN (SELECT k FROM dc) OR phone_id IN (SELECT k FROM rph) OR plan_id IN (SELECT k FROM dp)),
rpay AS (SELECT DISTINCT payment_id AS k FROM payments
         WHERE subscription_id IN (SELECT k FROM rsub) OR customer_id IN (SELECT k FROM dc)),
rreq AS (SELECT DISTINCT request_id AS k FROM support_requests WHERE customer_id IN (SELECT k FROM dc))
SELECT 'customers' AS table_name, customer_id AS row_key FROM customers
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT k FROM dc)
UNION ALL SELECT 'plans', plan_id FROM plans WHERE plan_id IS NULL OR plan_id NOT IN (SELECT k FROM dp)
UNION ALL SELECT 'phone_number', phone_id FROM phone_number WHERE phone_id IS NULL OR phone_id NOT IN (SELECT k FROM rph)
UNION ALL SELECT 'subscriptions', subscription_id FROM subscriptions
  WHERE subscription_id IS NULL OR subscription_id NOT IN (SELECT k FROM rsub)
UNION ALL SELECT 'payments', payment_id FROM payments WHERE payment_id IS NULL OR payment_id NOT IN (SELECT k FROM rpay)
UNION ALL SELECT 'customer_service_rep', csr_id FROM customer_service_rep
UNION ALL SELECT 'support_requests', request_id FROM support_requests
  WHERE request_id IS NULL OR request_id NOT IN (SELECT k FROM rreq)

SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'plans', count(*) FROM plans
UNION ALL SELECT 'phone_number', count(*) FROM phone_number
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'customer_service_rep', count(*) FROM customer_service_rep
UNION ALL SELECT 'support_requests', count(*) FROM support_requests

SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS total_rows, count(DISTINCT customer_id) AS distinct_values FROM customers
UNION ALL SELECT 'phone_number', 'phone_id', count(*), count(DISTINCT phone_id) FROM phone_number
UNION ALL SELECT 'phone_number', 'phone_number', count(*), count(DISTINCT phone_number) FROM phone_number
UNION ALL SELECT 'subscriptions', 'subscription_id', count(*), count(DISTINCT subscription_id) FROM subscriptions
UNION ALL SELECT 'payments', 'payment_id', count(*), count(DISTINCT payment_id) FROM payments
UNION ALL SELECT 'payments', 'subscription_id', count(*), count(DISTINCT subscription_id) FROM payments

SELECT 'phone_number' AS table_name, 'customer_id' AS fk_column, c.phone_id AS row_key, c.customer_id AS fk_value FROM phone_number c WHERE c.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'subscriptions' AS table_name, 'customer_id' AS fk_column, c.subscription_id AS row_key, c.customer_id AS fk_value FROM subscriptions c WHERE c.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'subscriptions' AS table_name, 'phone_id' AS fk_column, c.subscription_id AS row_key, c.phone_id AS fk_value FROM subscriptions c WHERE c.phone_id IS NULL OR NOT EXISTS (SELECT 1 FROM phone_number p WHERE p.phone_id = c.phone_id)
UNION ALL SELECT 'subscriptions' AS table_name, 'plan_id' AS fk_column, c.subscription_id AS row_key, c.plan_id AS fk_value FROM subscriptions c WHERE c.plan_id IS NULL OR NOT EXISTS (SELECT 1 FROM plans p WHERE p.plan_id = c.plan_id)
UNION ALL SELECT 'payments' AS table_name, 'subscription_id' AS fk_column, c.payment_id AS row_key, c.subscription_id AS fk_value FROM payments c WHERE c.subscription_id IS NULL OR NOT EXISTS (SELECT 1 FROM subscriptions p WHERE p.subscription_id = c.subscription_id)
UNION ALL SELECT 'payments' AS table_name, 'customer_id' AS fk_column, c.payment_id AS row_key, c.customer_id AS fk_value FROM payments c WHERE c.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'support_requests' AS table_name, 'customer_id' AS fk_column, c.request_id AS row_key, c.customer_id AS fk_value FROM support_requests c WHERE c.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'support_requests' AS table_name, 'csr_id' AS fk_column, c.request_id AS row_key, c.csr_id AS fk_value FROM support_requests c WHERE c.csr_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_service_rep p WHERE p.csr_id = c.csr_id)

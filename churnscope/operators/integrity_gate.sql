SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, 'not_null:customer_id' AS constraint_name, customer_id AS row_key FROM customers WHERE customer_id IS NULL
  UNION ALL SELECT 'customers' AS table_name, 'not_null:registration_date' AS constraint_name, customer_id AS row_key FROM customers WHERE registration_date IS NULL
  UNION ALL SELECT 'customers' AS table_name, 'not_null:date_of_birth' AS constraint_name, customer_id AS row_key FROM customers WHERE date_of_birth IS NULL
  UNION ALL SELECT 'customers' AS table_name, 'not_null:name' AS constraint_name, customer_id AS row_key FROM customers WHERE name IS NULL
  UNION ALL SELECT 'customers' AS table_name, 'not_null:email' AS constraint_name, customer_id AS row_key FROM customers WHERE email IS NULL
  UNION ALL SELECT 'customers' AS table_name, 'not_null:address' AS constraint_name, customer_id AS row_key FROM customers WHERE address IS NULL
  UNION ALL SELECT 'customers', 'max_length:customer_id', customer_id FROM customers WHERE length(customer_id) > 8
  UNION ALL SELECT 'customers', 'max_length:name', customer_id FROM customers WHERE length(name) > 100
  UNION ALL SELECT 'customers', 'max_length:email', customer_id FROM customers WHERE length(email) > 255
  UNION ALL SELECT 'plans' AS table_name, 'not_null:plan_id' AS constraint_name, plan_id AS row_key FROM plans WHERE plan_id IS NULL
  UNION ALL SELECT 'plans' AS table_name, 'not_null:plan_name' AS constraint_name, plan_id AS row_key FROM plans WHERE plan_name IS NULL
  UNION ALL SELECT 'plans' AS table_name, 'not_null:plan_description' AS constraint_name, plan_id AS row_key FROM plans WHERE plan_description IS NULL
  UNION ALL SELECT 'plans' AS table_name, 'not_null:plan_duration' AS constraint_name, plan_id AS row_key FROM plans WHERE plan_duration IS NULL
  UNION ALL SELECT 'plans' AS table_name, 'not_null:price' AS constraint_name, plan_id AS row_key FROM plans WHERE price IS NULL
  UNION ALL SELECT 'plans', 'max_length:plan_id', plan_id FROM plans WHERE length(plan_id) > 8
  UNION ALL SELECT 'plans', 'max_length:plan_name', plan_id FROM plans WHERE length(plan_name) > 100
  UNION ALL SELECT 'phone_number' AS table_name, 'not_null:phone_id' AS constraint_name, phone_id AS row_key FROM phone_number WHERE phone_id IS NULL
  UNION ALL SELECT 'phone_number' AS table_name, 'not_null:customer_id' AS constraint_name, phone_id AS row_key FROM phone_number WHERE customer_id IS NULL
  UNION ALL SELECT 'phone_number' AS table_name, 'not_null:phone_number' AS constraint_name, phone_id AS row_key FROM phone_number WHERE phone_number IS NULL
  UNION ALL SELECT 'phone_number' AS table_name, 'not_null:activation_date' AS constraint_name, phone_id AS row_key FROM phone_number WHERE activation_date IS NULL
  UNION ALL SELECT 'phone_number', 'max_length:phone_id', phone_id FROM phone_number WHERE length(phone_id) > 8
  UNION ALL SELECT 'phone_number', 'max_length:customer_id', phone_id FROM phone_number WHERE length(customer_id) > 8
  UNION ALL SELECT 'phone_number', 'max_length:phone_number', phone_id FROM phone_number WHERE length(phone_number) > 15
  UNION ALL SELECT 'subscriptions' AS table_name, 'not_null:subscription_id' AS constraint_name, subscription_id AS row_key FROM subscriptions WHERE subscription_id IS NULL
  UNION ALL SELECT 'subscriptions' AS table_name, 'not_null:customer_id' AS constraint_name, subscription_id AS row_key FROM subscriptions WHERE customer_id IS NULL
  UNION ALL SELECT 'subscriptions' AS table_name, 'not_null:phone_id' AS constraint_name, subscription_id AS row_key FROM subscriptions WHERE phone_id IS NULL
  UNION ALL SELECT 'subscriptions' AS table_name, 'not_null:plan_id' AS constraint_name, subscription_id AS row_key FROM subscriptions WHERE plan_id IS NULL
  UNION ALL SELECT 'subscriptions' AS table_name, 'not_null:start_date' AS constraint_name, subscription_id AS row_key FROM subscriptions WHERE start_date IS NULL
  UNION ALL SELECT 'subscriptions' AS table_name, 'not_null:end_date' AS constraint_name, subscription_id AS row_key FROM subscriptions WHERE end_date IS NULL
  UNION ALL SELECT 'subscriptions', 'max_length:subscription_id', subscription_id FROM subscriptions WHERE length(subscription_id) > 10
  UNION ALL SELECT 'subscriptions', 'max_length:customer_id', subscription_id FROM subscriptions WHERE length(customer_id) > 8
  UNION ALL SELECT 'subscriptions', 'max_length:phone_id', subscription_id FROM subscriptions WHERE length(phone_id) > 8
  UNION ALL SELECT 'subscriptions', 'max_length:plan_id', subscription_id FROM subscriptions WHERE length(plan_id) > 8
  UNION ALL SELECT 'payments' AS table_name, 'not_null:payment_id' AS constraint_name, payment_id AS row_key FROM payments WHERE payment_id IS NULL
  UNION ALL SELECT 'payments' AS table_name, 'not_null:subscription_id' AS constraint_name, payment_id AS row_key FROM payments WHERE subscription_id IS NULL
  UNION ALL SELECT 'payments' AS table_name, 'not_null:customer_id' AS constraint_name, payment_id AS row_key FROM payments WHERE customer_id IS NULL
  UNION ALL SELECT 'payments' AS table_name, 'not_null:payment_date' AS constraint_name, payment_id AS row_key FROM payments WHERE payment_date IS NULL
  UNION ALL SELECT 'payments' AS table_name, 'not_null:payment_method' AS constraint_name, payment_id AS row_key FROM payments WHERE payment_method IS NULL
  UNION ALL SELECT 'payments' AS table_name, 'not_null:amount' AS constraint_name, payment_id AS row_key FROM payments WHERE amount IS NULL
  UNION ALL SELECT 'payments', 'max_length:payment_id', payment_id FROM payments WHERE length(payment_id) > 12
  UNION ALL SELECT 'payments', 'max_length:subscription_id', payment_id FROM payments WHERE length(subscription_id) > 10
  UNION ALL SELECT 'payments', 'max_length:customer_id', payment_id FROM payments WHERE length(customer_id) > 8
  UNION ALL SELECT 'payments', 'max_length:payment_method', payment_id FROM payments WHERE length(payment_method) > 20
  UNION ALL SELECT 'customer_service_rep' AS table_name, 'not_null:csr_id' AS constraint_name, csr_id AS row_key FROM customer_service_rep WHERE csr_id IS NULL
  UNION ALL SELECT 'customer_service_rep' AS table_name, 'not_null:csr_name' AS constraint_name, csr_id AS row_key FROM customer_service_rep WHERE csr_name IS NULL
  UNION ALL SELECT 'customer_service_rep' AS table_name, 'not_null:employment_type' AS constraint_name, csr_id AS row_key FROM customer_service_rep WHERE employment_type IS NULL
  UNION ALL SELECT 'customer_service_rep', 'max_length:csr_id', csr_id FROM customer_service_rep WHERE length(csr_id) > 12
  UNION ALL SELECT 'customer_service_rep', 'max_length:csr_name', csr_id FROM customer_service_rep WHERE length(csr_name) > 100
  UNION ALL SELECT 'customer_service_rep', 'max_length:employment_type', csr_id FROM customer_service_rep WHERE length(employment_type) > 20
  UNION ALL SELECT 'support_requests' AS table_name, 'not_null:request_id' AS constraint_name, request_id AS row_key FROM support_requests WHERE request_id IS NULL
  UNION ALL SELECT 'support_requests' AS table_name, 'not_null:customer_id' AS constraint_name, request_id AS row_key FROM support_requests WHERE customer_id IS NULL
  UNION ALL SELECT 'support_requests' AS table_name, 'not_null:open_time' AS constraint_name, request_id AS row_key FROM support_requests WHERE open_time IS NULL
  UNION ALL SELECT 'support_requests' AS table_name, 'not_null:closed_time' AS constraint_name, request_id AS row_key FROM support_requests WHERE closed_time IS NULL
  UNION ALL SELECT 'support_requests' AS table_name, 'not_null:request_type' AS constraint_name, request_id AS row_key FROM support_requests WHERE request_type IS NULL
  UNION ALL SELECT 'support_requests' AS table_name, 'not_null:csr_id' AS constraint_name, request_id AS row_key FROM support_requests WHERE csr_id IS NULL
  UNION ALL SELECT 'support_requests', 'max_length:request_id', request_id FROM support_requests WHERE length(request_id) > 20
  UNION ALL SELECT 'support_requests', 'max_length:customer_id', request_id FROM support_requests WHERE length(customer_id) > 8
  UNION ALL SELECT 'support_requests', 'max_length:request_type', request_id FROM support_requests WHERE length(request_type) > 50
  UNION ALL SELECT 'support_requests', 'max_length:csr_id', request_id FROM support_requests WHERE length(csr_id) > 12
  UNION ALL SELECT 'plans', 'check:plan_duration', plan_id FROM plans WHERE plan_duration NOT IN (28, 365)
  UNION ALL SELECT 'plans', 'check:price', plan_id FROM plans WHERE price < 0
  UNION ALL SELECT 'payments', 'check:amount', payment_id FROM payments WHERE amount < 0
  UNION ALL SELECT 'payments', 'check:payment_method', payment_id FROM payments WHERE payment_method NOT IN ('Credit Card', 'Debit Card', 'Bank Transfer', 'Cash', 'PayPal')
  UNION ALL SELECT 'customer_service_rep', 'check:employment_type', csr_id FROM customer_service_rep WHERE employment_type NOT IN ('Full-time', 'Part-time')
  UNION ALL SELECT 'support_requests', 'check:request_type', request_id FROM support_requests WHERE request_type NOT IN ('Billing & Payments', 'Technical Support', 'Service & Account Management', 'Security & Fraud', 'General Inquiry')
  UNION ALL SELECT 'customers', 'primary_key:customer_id', customer_id FROM customers WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL SELECT 'plans', 'primary_key:plan_id', plan_id FROM plans WHERE plan_id IN (SELECT plan_id FROM plans GROUP BY plan_id HAVING count(*) > 1)
  UNION ALL SELECT 'phone_number', 'primary_key:phone_id', phone_id FROM phone_number WHERE phone_id IN (SELECT phone_id FROM phone_number GROUP BY phone_id HAVING count(*) > 1)
  UNION ALL SELECT 'subscriptions', 'primary_key:subscription_id', subscription_id FROM subscriptions WHERE subscription_id IN (SELECT subscription_id FROM subscriptions GROUP BY subscription_id HAVING count(*) > 1)
  UNION ALL SELECT 'payments', 'primary_key:payment_id', payment_id FROM payments WHERE payment_id IN (SELECT payment_id FROM payments GROUP BY payment_id HAVING count(*) > 1)
  UNION ALL SELECT 'customer_service_rep', 'primary_key:csr_id', csr_id FROM customer_service_rep WHERE csr_id IN (SELECT csr_id FROM customer_service_rep GROUP BY csr_id HAVING count(*) > 1)
  UNION ALL SELECT 'support_requests', 'primary_key:request_id', request_id FROM support_requests WHERE request_id IN (SELECT request_id FROM support_requests GROUP BY request_id HAVING count(*) > 1)
  UNION ALL SELECT 'phone_number', 'unique:phone_number', phone_id FROM phone_number WHERE phone_number IN (SELECT phone_number FROM phone_number GROUP BY phone_number HAVING count(*) > 1)
  UNION ALL SELECT 'payments', 'unique:subscription_id', payment_id FROM payments WHERE subscription_id IN (SELECT subscription_id FROM payments GROUP BY subscription_id HAVING count(*) > 1)
  UNION ALL SELECT 'phone_number', 'foreign_key:customer_id', phone_id FROM phone_number c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
  UNION ALL SELECT 'subscriptions', 'foreign_key:customer_id', subscription_id FROM subscriptions c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
  UNION ALL SELECT 'subscriptions', 'foreign_key:phone_id', subscription_id FROM subscriptions c WHERE phone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM phone_number p WHERE p.phone_id = c.phone_id)
  UNION ALL SELECT 'subscriptions', 'foreign_key:plan_id', subscription_id FROM subscriptions c WHERE plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plans p WHERE p.plan_id = c.plan_id)
  UNION ALL SELECT 'payments', 'foreign_key:subscription_id', payment_id FROM payments c WHERE subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscriptions p WHERE p.subscription_id = c.subscription_id)
  UNION ALL SELECT 'payments', 'foreign_key:customer_id', payment_id FROM payments c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
  UNION ALL SELECT 'support_requests', 'foreign_key:customer_id', request_id FROM support_requests c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
  UNION ALL SELECT 'support_requests', 'foreign_key:csr_id', request_id FROM support_requests c WHERE csr_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_service_rep p WHERE p.csr_id = c.csr_id)
)

SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'registration_date' AS column_name, count(*) - count(registration_date) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'date_of_birth' AS column_name, count(*) - count(date_of_birth) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'name' AS column_name, count(*) - count(name) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, count(*) - count(email) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'address' AS column_name, count(*) - count(address) AS null_count FROM customers
UNION ALL SELECT 'phone_number' AS table_name, 'phone_id' AS column_name, count(*) - count(phone_id) AS null_count FROM phone_number
UNION ALL SELECT 'phone_number' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS null_count FROM phone_number
UNION ALL SELECT 'phone_number' AS table_name, 'phone_number' AS column_name, count(*) - count(phone_number) AS null_count FROM phone_number
UNION ALL SELECT 'phone_number' AS table_name, 'activation_date' AS column_name, count(*) - count(activation_date) AS null_count FROM phone_number
UNION ALL SELECT 'subscriptions' AS table_name, 'subscription_id' AS column_name, count(*) - count(subscription_id) AS null_count FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS null_count FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'phone_id' AS column_name, count(*) - count(phone_id) AS null_count FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'plan_id' AS column_name, count(*) - count(plan_id) AS null_count FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'start_date' AS column_name, count(*) - count(start_date) AS null_count FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'end_date' AS column_name, count(*) - count(end_date) AS null_count FROM subscriptions
UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS column_name, count(*) - count(payment_id) AS null_count FROM payments
UNION ALL SELECT 'payments' AS table_name, 'subscription_id' AS column_name, count(*) - count(subscription_id) AS null_count FROM payments
UNION ALL SELECT 'payments' AS table_name, 'customer_id' AS column_name, count(*) - count(customer_id) AS null_count FROM payments
UNION ALL SELECT 'payments' AS table_name, 'payment_date' AS column_name, count(*) - count(payment_date) AS null_count FROM payments
UNION ALL SELECT 'payments' AS table_name, 'payment_method' AS column_name, count(*) - count(payment_method) AS null_count FROM payments
UNION ALL SELECT 'payments' AS table_name, 'amount' AS column_name, count(*) - count(amount) AS null_count FROM payments

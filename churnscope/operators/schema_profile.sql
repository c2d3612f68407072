SELECT 'customers' AS table_name, 1 AS ordinal_position, 'customer_id' AS column_name, 'string' AS data_type, CAST(8 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(customer_id)) AS INTEGER) FROM customers) AS observed_max_length
UNION ALL SELECT 'customers' AS table_name, 2 AS ordinal_position, 'registration_date' AS column_name, 'date' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS observed_max_length
UNION ALL SELECT 'customers' AS table_name, 3 AS ordinal_position, 'date_of_birth' AS column_name, 'date' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS observed_max_length
UNION ALL SELECT 'customers' AS table_name, 4 AS ordinal_position, 'name' AS column_name, 'string' AS data_type, CAST(100 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(name)) AS INTEGER) FROM customers) AS observed_max_length
UNION ALL SELECT 'customers' AS table_name, 5 AS ordinal_position, 'email' AS column_name, 'string' AS data_type, CAST(255 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(email)) AS INTEGER) FROM customers) AS observed_max_length
UNION ALL SELECT 'customers' AS table_name, 6 AS ordinal_position, 'address' AS column_name, 'string' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(address)) AS INTEGER) FROM customers) AS observed_max_length
UNION ALL SELECT 'plans' AS table_name, 1 AS ordinal_position, 'plan_id' AS column_name, 'string' AS data_type, CAST(8 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(plan_id)) AS INTEGER) FROM plans) AS observed_max_length
UNION ALL SELECT 'plans' AS table_name, 2 AS ordinal_position, 'plan_name' AS column_name, 'string' AS data_type, CAST(100 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(plan_name)) AS INTEGER) FROM plans) AS observed_max_length
UNION ALL SELECT 'plans' AS table_name, 3 AS ordinal_position, 'plan_description' AS column_name, 'string' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(plan_description)) AS INTEGER) FROM plans) AS observed_max_length
UNION ALL SELECT 'plans' AS table_name, 4 AS ordinal_position, 'plan_duration' AS column_name, 'int' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS observed_max_length
UNION ALL SELECT 'plans' AS table_name, 5 AS ordinal_position, 'price' AS column_name, 'decimal(10,2)' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS observed_max_length
UNION ALL SELECT 'phone_number' AS table_name, 1 AS ordinal_position, 'phone_id' AS column_name, 'string' AS data_type, CAST(8 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(phone_id)) AS INTEGER) FROM phone_number) AS observed_max_length
UNION ALL SELECT 'phone_number' AS table_name, 2 AS ordinal_position, 'customer_id' AS column_name, 'string' AS data_type, CAST(8 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(customer_id)) AS INTEGER) FROM phone_number) AS observed_max_length
UNION ALL SELECT 'phone_number' AS table_name, 3 AS ordinal_position, 'phone_number' AS column_name, 'string' AS data_type, CAST(15 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(phone_number)) AS INTEGER) FROM phone_number) AS observed_max_length
UNION ALL SELECT 'phone_number' AS table_name, 4 AS ordinal_position, 'activation_date' AS column_name, 'date' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS observed_max_length
UNION ALL SELECT 'subscriptions' AS table_name, 1 AS ordinal_position, 'subscription_id' AS column_name, 'string' AS data_type, CAST(10 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(subscription_id)) AS INTEGER) FROM subscriptions) AS observed_max_length
UNION ALL SELECT 'subscriptions' AS table_name, 2 AS ordinal_position, 'customer_id' AS column_name, 'string' AS data_type, CAST(8 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(customer_id)) AS INTEGER) FROM subscriptions) AS observed_max_length
UNION ALL SELECT 'subscriptions' AS table_name, 3 AS ordinal_position, 'phone_id' AS column_name, 'string' AS data_type, CAST(8 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(phone_id)) AS INTEGER) FROM subscriptions) AS observed_max_length
UNION ALL SELECT 'subscriptions' AS table_name, 4 AS ordinal_position, 'plan_id' AS column_name, 'string' AS data_type, CAST(8 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(plan_id)) AS INTEGER) FROM subscriptions) AS observed_max_length
UNION ALL SELECT 'subscriptions' AS table_name, 5 AS ordinal_position, 'start_date' AS column_name, 'date' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS observed_max_length
UNION ALL SELECT 'subscriptions' AS table_name, 6 AS ordinal_position, 'end_date' AS column_name, 'date' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS observed_max_length
UNION ALL SELECT 'payments' AS table_name, 1 AS ordinal_position, 'payment_id' AS column_name, 'string' AS data_type, CAST(12 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(payment_id)) AS INTEGER) FROM payments) AS observed_max_length
UNION ALL SELECT 'payments' AS table_name, 2 AS ordinal_position, 'subscription_id' AS column_name, 'string' AS data_type, CAST(10 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(subscription_id)) AS INTEGER) FROM payments) AS observed_max_length
UNION ALL SELECT 'payments' AS table_name, 3 AS ordinal_position, 'customer_id' AS column_name, 'string' AS data_type, CAST(8 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(customer_id)) AS INTEGER) FROM payments) AS observed_max_length
UNION ALL SELECT 'payments' AS table_name, 4 AS ordinal_position, 'payment_date' AS column_name, 'date' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS observed_max_length
UNION ALL SELECT 'payments' AS table_name, 5 AS ordinal_position, 'payment_method' AS column_name, 'string' AS data_type, CAST(20 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(payment_method)) AS INTEGER) FROM payments) AS observed_max_length
UNION ALL SELECT 'payments' AS table_name, 6 AS ordinal_position, 'amount' AS column_name, 'decimal(10,2)' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS observed_max_length
UNION ALL SELECT 'customer_service_rep' AS table_name, 1 AS ordinal_position, 'csr_id' AS column_name, 'string' AS data_type, CAST(12 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(csr_id)) AS INTEGER) FROM customer_service_rep) AS observed_max_length
UNION ALL SELECT 'customer_service_rep' AS table_name, 2 AS ordinal_position, 'csr_name' AS column_name, 'string' AS data_type, CAST(100 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(csr_name)) AS INTEGER) FROM customer_service_rep) AS observed_max_length
UNION ALL SELECT 'customer_service_rep' AS table_name, 3 AS ordinal_position, 'employment_type' AS column_name, 'string' AS data_type, CAST(20 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(employment_type)) AS INTEGER) FROM customer_service_rep) AS observed_max_length
UNION ALL SELECT 'support_requests' AS table_name, 1 AS ordinal_position, 'request_id' AS column_name, 'string' AS data_type, CAST(20 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(request_id)) AS INTEGER) FROM support_requests) AS observed_max_length
UNION ALL SELECT 'support_requests' AS table_name, 2 AS ordinal_position, 'customer_id' AS column_name, 'string' AS data_type, CAST(8 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(customer_id)) AS INTEGER) FROM support_requests) AS observed_max_length
UNION ALL SELECT 'support_requests' AS table_name, 3 AS ordinal_position, 'open_time' AS column_name, 'timestamp_ntz' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS observed_max_length
UNION ALL SELECT 'support_requests' AS table_name, 4 AS ordinal_position, 'closed_time' AS column_name, 'timestamp_ntz' AS data_type, CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS observed_max_length
UNION ALL SELECT 'support_requests' AS table_name, 5 AS ordinal_position, 'request_type' AS column_name, 'string' AS data_type, CAST(50 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(request_type)) AS INTEGER) FROM support_requests) AS observed_max_length
UNION ALL SELECT 'support_requests' AS table_name, 6 AS ordinal_position, 'csr_id' AS column_name, 'string' AS data_type, CAST(12 AS INTEGER) AS character_maximum_length, (SELECT CAST(max(length(csr_id)) AS INTEGER) FROM support_requests) AS observed_max_length

SELECT 'customers' AS table_name, 'email' AS column_name, email AS key_value, count(*) AS duplicate_count FROM customers GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'phone_number' AS table_name, 'phone_number' AS column_name, phone_number AS key_value, count(*) AS duplicate_count FROM phone_number GROUP BY phone_number HAVING count(*) > 1
UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS column_name, payment_id AS key_value, count(*) AS duplicate_count FROM payments GROUP BY payment_id HAVING count(*) > 1
UNION ALL SELECT 'payments' AS table_name, 'subscription_id' AS column_name, subscription_id AS key_value, count(*) AS duplicate_count FROM payments GROUP BY subscription_id HAVING count(*) > 1
UNION ALL SELECT 'customer_service_rep' AS table_name, 'csr_id' AS column_name, csr_id AS key_value, count(*) AS duplicate_count FROM customer_service_rep GROUP BY csr_id HAVING count(*) > 1

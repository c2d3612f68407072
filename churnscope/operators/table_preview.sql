SELECT * FROM customers ORDER BY customer_id LIMIT 10

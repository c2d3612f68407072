SELECT customer_id, date_of_birth, registration_date FROM customers WHERE registration_date < date_of_birth

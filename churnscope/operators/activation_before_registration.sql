SELECT p.phone_id, p.customer_id, c.registration_date, p.activation_date FROM phone_number p JOIN customers c ON c.customer_id = p.customer_id WHERE p.activation_date < c.registration_date

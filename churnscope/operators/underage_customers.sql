SELECT * FROM (SELECT customer_id, date_of_birth, registration_date, CASE WHEN date_of_birth IS NULL OR registration_date IS NULL THEN NULL WHEN registration_date >= date_of_birth THEN year(registration_date) - year(date_of_birth) - CASE WHEN month(registration_date) * 100 + day(registration_date) < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END ELSE -(year(date_of_birth) - year(registration_date) - CASE WHEN month(date_of_birth) * 100 + day(date_of_birth) < month(registration_date) * 100 + day(registration_date) THEN 1 ELSE 0 END) END AS age_at_registration FROM customers) WHERE age_at_registration < 16

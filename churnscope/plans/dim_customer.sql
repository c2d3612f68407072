SELECT customer_id, name AS customer_name, email, address, date_of_birth, registration_date,
  year(registration_date) AS registration_year, CAST(date_trunc('month', registration_date) AS DATE) AS registration_month,
  CASE WHEN date_of_birth IS NULL OR registration_date IS NULL THEN NULL WHEN registration_date >= date_of_birth THEN year(registration_date) - year(date_of_birth) - CASE WHEN month(registration_date) * 100 + day(registration_date) < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END ELSE -(year(date_of_birth) - year(registration_date) - CASE WHEN month(date_of_birth) * 100 + day(date_of_birth) < month(registration_date) * 100 + day(registration_date) THEN 1 ELSE 0 END) END AS age_at_registration,
  CASE WHEN date_of_birth IS NULL OR DATE '2025-01-01' IS NULL THEN NULL WHEN DATE '2025-01-01' >= date_of_birth THEN year(DATE '2025-01-01') - year(date_of_birth) - CASE WHEN month(DATE '2025-01-01') * 100 + day(DATE '2025-01-01') < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END ELSE -(year(date_of_birth) - year(DATE '2025-01-01') - CASE WHEN month(date_of_birth) * 100 + day(date_of_birth) < month(DATE '2025-01-01') * 100 + day(DATE '2025-01-01') THEN 1 ELSE 0 END) END AS age_as_of_2025
FROM customers

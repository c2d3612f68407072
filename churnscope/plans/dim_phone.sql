SELECT phone_id, customer_id, phone_number, activation_date, year(activation_date) AS activation_year,
  CAST(date_trunc('month', activation_date) AS DATE) AS activation_month,
  CASE WHEN activation_date IS NULL OR DATE '2025-01-01' IS NULL THEN NULL WHEN DATE '2025-01-01' >= activation_date THEN year(DATE '2025-01-01') - year(activation_date) - CASE WHEN month(DATE '2025-01-01') * 100 + day(DATE '2025-01-01') < month(activation_date) * 100 + day(activation_date) THEN 1 ELSE 0 END ELSE -(year(activation_date) - year(DATE '2025-01-01') - CASE WHEN month(activation_date) * 100 + day(activation_date) < month(DATE '2025-01-01') * 100 + day(DATE '2025-01-01') THEN 1 ELSE 0 END) END AS phone_age_as_of_2025
FROM phone_number

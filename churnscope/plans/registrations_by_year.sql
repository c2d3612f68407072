WITH y AS (
  SELECT CAST(year(registration_date) AS INTEGER) AS registration_year, count(*) AS registrations
  FROM customers WHERE registration_date IS NOT NULL GROUP BY 1
)
SELECT a.registration_year, a.registrations, a.registrations - p.registrations AS change,
  100.0 * (a.registrations - p.registrations) / p.registrations AS growth_percent
FROM y a LEFT JOIN y p ON p.registration_year = a.registration_year - 1

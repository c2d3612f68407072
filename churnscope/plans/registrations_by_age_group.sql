WITH c AS (
  SELECT registration_date, CASE WHEN CASE WHEN date_of_birth IS NULL OR registration_date IS NULL THEN NULL WHEN registration_date >= date_of_birth THEN year(registration_date) - year(date_of_birth) - CASE WHEN month(registration_date) * 100 + day(registration_date) < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END ELSE -(year(date_of_birth) - year(registration_date) - CASE WHEN month(date_of_birth) * 100 + day(date_of_birth) < month(registration_date) * 100 + day(registration_date) THEN 1 ELSE 0 END) END IS NULL THEN 'Unknown' WHEN CASE WHEN date_of_birth IS NULL OR registration_date IS NULL THEN NULL WHEN registration_date >= date_of_birth THEN year(registration_date) - year(date_of_birth) - CASE WHEN month(registration_date) * 100 + day(registration_date) < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END ELSE -(year(date_of_birth) - year(registration_date) - CASE WHEN month(date_of_birth) * 100 + day(date_of_birth) < month(registration_date) * 100 + day(registration_date) THEN 1 ELSE 0 END) END < 18 THEN 'Under 18' WHEN CASE WHEN date_of_birth IS NULL OR registration_date IS NULL THEN NULL WHEN registration_date >= date_of_birth THEN year(registration_date) - year(date_of_birth) - CASE WHEN month(registration_date) * 100 + day(registration_date) < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END ELSE -(year(date_of_birth) - year(registration_date) - CASE WHEN month(date_of_birth) * 100 + day(date_of_birth) < month(registration_date) * 100 + day(registration_date) THEN 1 ELSE 0 END) END < 25 THEN '18-24' WHEN CASE WHEN date_of_birth IS NULL OR registration_date IS NULL THEN NULL WHEN registration_date >= date_of_birth THEN year(registration_date) - year(date_of_birth) - CASE WHEN month(registration_date) * 100 + day(registration_date) < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END ELSE -(year(date_of_birth) - year(registration_date) - CASE WHEN month(date_of_birth) * 100 + day(date_of_birth) < month(registration_date) * 100 + day(registration_date) THEN 1 ELSE 0 END) END < 35 THEN '25-34' WHEN CASE WHEN date_of_birth IS NULL OR registration_date IS NULL THEN NULL WHEN registration_date >= date_of_birth THEN year(registration_date) - year(date_of_birth) - CASE WHEN month(registration_date) * 100 + day(registration_date) < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END ELSE -(year(date_of_birth) - year(registration_date) - CASE WHEN month(date_of_birth) * 100 + day(date_of_birth) < month(registration_date) * 100 + day(registration_date) THEN 1 ELSE 0 END) END < 45 THEN '35-44' WHEN CASE WHEN date_of_birth IS NULL OR registration_date IS NULL THEN NULL WHEN registration_date >= date_of_birth THEN year(registration_date) - year(date_of_birth) - CASE WHEN month(registration_date) * 100 + day(registration_date) < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END ELSE -(year(date_of_birth) - year(registration_date) - CASE WHEN month(date_of_birth) * 100 + day(date_of_birth) < month(registration_date) * 100 + day(registration_date) THEN 1 ELSE 0 END) END < 55 THEN '45-54' WHEN CASE WHEN date_of_birth IS NULL OR registration_date IS NULL THEN NULL WHEN registration_date >= date_of_birth THEN year(registration_date) - year(date_of_birth) - CASE WHEN month(registration_date) * 100 + day(registration_date) < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END ELSE -(year(date_of_birth) - year(registration_date) - CASE WHEN month(date_of_birth) * 100 + day(date_of_birth) < month(registration_date) * 100 + day(registration_date) THEN 1 ELSE 0 END) END < 65 THEN '55-64' ELSE '65+' END AS age_group FROM customers
)
SELECT age_group, count(*) FILTER (WHERE year(registration_date) = 2023) AS registrations_2023,
  count(*) FILTER (WHERE year(registration_date) = 2024) AS registrations_2024,
  count(*) FILTER (WHERE year(registration_date) = 2024) - count(*) FILTER (WHERE year(registration_date) = 2023) AS change,
  100.0 * (count(*) FILTER (WHERE year(registration_date) = 2024) - count(*) FILTER (WHERE year(registration_date) = 2023))
    / nullif(count(*) FILTER (WHERE year(registration_date) = 2023), 0) AS percent_change
FROM c WHERE year(registration_date) IN (2023, 2024) GROUP BY age_group

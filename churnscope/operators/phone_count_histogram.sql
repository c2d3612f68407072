SELECT phone_count, count(*) AS customer_count FROM (SELECT customer_id, count(*) AS phone_count FROM phone_number GROUP BY customer_id) GROUP BY phone_count ORDER BY phone_count

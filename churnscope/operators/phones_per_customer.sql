SELECT customer_id, count(*) AS phone_count FROM phone_number GROUP BY customer_id ORDER BY phone_count DESC, customer_id

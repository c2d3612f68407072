SELECT employment_type, count(csr_id) AS total_csr FROM customer_service_rep GROUP BY employment_type

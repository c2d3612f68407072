SELECT DISTINCT csr_id, csr_name, employment_type FROM customer_service_rep

SELECT request_type, count(*) AS total_request FROM support_requests GROUP BY request_type ORDER BY total_request DESC

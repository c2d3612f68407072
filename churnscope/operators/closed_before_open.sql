SELECT request_id, open_time, closed_time FROM support_requests WHERE closed_time < open_time

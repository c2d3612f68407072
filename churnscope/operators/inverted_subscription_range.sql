SELECT * FROM subscriptions WHERE start_date > end_date

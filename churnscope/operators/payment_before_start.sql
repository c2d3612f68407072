SELECT p.payment_id, p.payment_method, p.subscription_id, p.payment_date, s.start_date FROM payments p JOIN subscriptions s ON s.subscription_id = p.subscription_id WHERE p.payment_date < s.start_date

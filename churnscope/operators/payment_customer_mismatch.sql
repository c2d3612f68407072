SELECT p.payment_id, p.subscription_id, p.customer_id AS payment_customer_id, s.customer_id AS subscription_customer_id FROM payments p JOIN subscriptions s ON s.subscription_id = p.subscription_id WHERE p.customer_id <> s.customer_id

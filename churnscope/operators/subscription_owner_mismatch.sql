SELECT s.subscription_id, s.customer_id AS subscription_customer, p.customer_id AS phone_owner, s.phone_id FROM subscriptions s JOIN phone_number p ON p.phone_id = s.phone_id WHERE s.customer_id <> p.customer_id

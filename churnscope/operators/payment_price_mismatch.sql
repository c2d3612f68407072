SELECT p.payment_id, p.subscription_id, s.plan_id, p.amount, pl.price FROM payments p JOIN subscriptions s ON s.subscription_id = p.subscription_id JOIN plans pl ON pl.plan_id = s.plan_id WHERE p.amount <> pl.price

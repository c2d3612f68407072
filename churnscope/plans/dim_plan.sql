SELECT DISTINCT plan_id, plan_name, plan_description, plan_duration, price FROM plans

WITH rp AS (
  SELECT DISTINCT plan_id, plan_name, plan_description, plan_duration, price,
    CASE plan_name WHEN 'Basic28' THEN 1 WHEN 'Basic365' THEN 2 WHEN 'DataPlus28' THEN 3
                   WHEN 'DataPlus365' THEN 4 WHEN 'Unlimited28' THEN 5 WHEN 'Unlimited365' THEN 6 END AS plan_rank,
    CASE WHEN plan_name IN ('Basic28', 'Basic365') THEN 'Basic'
         WHEN plan_name IN ('DataPlus28', 'DataPlus365') THEN 'DataPlus'
         WHEN plan_name IN ('Unlimited28', 'Unlimited365') THEN 'Unlimited' END AS plan_tier,
    CASE WHEN plan_name IN ('Basic28', 'DataPlus28', 'Unlimited28') THEN 28
         WHEN plan_name IN ('Basic365', 'DataPlus365', 'Unlimited365') THEN 365 END AS plan_cycle_days
  FROM plans
)
SELECT * FROM rp

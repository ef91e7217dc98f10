SELECT CAST(user_id AS BIGINT) AS user_id, start_date AS switch_date, from_plan, plan AS to_plan,
       CASE WHEN from_plan NOT IN ('Basic', 'Standard', 'Pro') OR plan NOT IN ('Basic', 'Standard', 'Pro') THEN 'other'
            WHEN list_position(['Basic', 'Standard', 'Pro'], plan) > list_position(['Basic', 'Standard', 'Pro'], from_plan) THEN 'upgrade'
            ELSE 'downgrade' END AS direction
FROM (
    SELECT user_id, start_date, plan,
           lag(plan) OVER (PARTITION BY user_id ORDER BY start_date, plan COLLATE "C") AS from_plan
    FROM (SELECT DISTINCT user_id, start_date, plan FROM subscriptions WHERE user_id IS NOT NULL AND plan IS NOT NULL) p
) s
WHERE from_plan IS NOT NULL AND from_plan <> plan

-- uses: stg_users
SELECT CAST(user_id AS BIGINT) AS user_id, plan, start_date, end_date, price
FROM subscriptions
WHERE (user_id IS NULL OR user_id IN (SELECT user_id FROM stg_users))
  AND (plan IS NULL OR plan IN ('Basic', 'Standard', 'Pro'))
  AND start_date IS NOT NULL

SELECT subscription_id, user_id, plan, start_date, end_date, price, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY loaded_at DESC) AS rn FROM subscriptions
) r
WHERE rn = 1

SELECT table_name, 'primary_key' AS rule, column_name, value, CAST(n_rows AS BIGINT) AS n_rows
FROM (
    SELECT 'members' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS n_rows
    FROM members GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
    UNION ALL
    SELECT 'subscriptions', 'subscription_id', CAST(subscription_id AS VARCHAR), count(*)
    FROM subscriptions GROUP BY subscription_id HAVING subscription_id IS NULL OR count(*) > 1
    UNION ALL
    SELECT 'workouts', 'workout_id', CAST(workout_id AS VARCHAR), count(*)
    FROM workouts GROUP BY workout_id HAVING workout_id IS NULL OR count(*) > 1
) v

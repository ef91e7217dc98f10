SELECT table_name, 'foreign_key' AS rule, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, CAST(n_rows AS BIGINT) AS n_rows
FROM (
    SELECT 'subscriptions' AS table_name, user_id, count(*) AS n_rows FROM subscriptions
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members WHERE user_id IS NOT NULL)
    GROUP BY user_id
    UNION ALL
    SELECT 'workouts', user_id, count(*) FROM workouts
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members WHERE user_id IS NOT NULL)
    GROUP BY user_id
) v

SELECT table_name, 'max_length' AS rule, column_name, value, CAST(count(*) AS BIGINT) AS n_rows
FROM (
    SELECT 'members' AS table_name, 'name' AS column_name, name AS value, 100 AS lim FROM members
    UNION ALL SELECT 'members', 'email', email, 100 FROM members
    UNION ALL SELECT 'members', 'gender', gender, 10 FROM members
    UNION ALL SELECT 'members', 'age_group', age_group, 10 FROM members
    UNION ALL SELECT 'subscriptions', 'plan', plan, 20 FROM subscriptions
    UNION ALL SELECT 'workouts', 'workout_type', workout_type, 50 FROM workouts
) v
WHERE value IS NOT NULL AND length(rtrim(value, ' ')) > lim
GROUP BY table_name, column_name, value

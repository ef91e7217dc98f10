SELECT table_name, 'not_null' AS rule, column_name, CAST(NULL AS VARCHAR) AS value, CAST(n_rows AS BIGINT) AS n_rows
FROM (
    SELECT 'members' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS n_rows FROM members
    UNION ALL SELECT 'members', 'signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM members
    UNION ALL SELECT 'members', 'branch_id', count(*) FILTER (WHERE branch_id IS NULL) FROM members
    UNION ALL SELECT 'members', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM members
    UNION ALL SELECT 'members', 'age_group', count(*) FILTER (WHERE age_group IS NULL) FROM members
    UNION ALL SELECT 'subscriptions', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM subscriptions
    UNION ALL SELECT 'workouts', 'workout_date', count(*) FILTER (WHERE workout_date IS NULL) FROM workouts
    UNION ALL SELECT 'workouts', 'workout_time', count(*) FILTER (WHERE workout_time IS NULL) FROM workouts
) v
WHERE n_rows > 0

SELECT table_name, month, CAST(count(*) AS BIGINT) AS late_rows, CAST(max(date_diff('day', day, landed)) AS INTEGER) AS max_delay_days
FROM (
    SELECT 'subscriptions' AS table_name, start_date AS day, CAST(timezone('UTC', loaded_at) AS DATE) AS landed,
           CAST(date_trunc('month', start_date) AS DATE) AS month
    FROM subscriptions
    UNION ALL
    SELECT 'workouts', workout_date, CAST(timezone('UTC', loaded_at) AS DATE), CAST(date_trunc('month', workout_date) AS DATE)
    FROM workouts
) r
WHERE date_trunc('month', landed) > date_trunc('month', day)
GROUP BY table_name, month

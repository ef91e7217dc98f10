SELECT CAST(user_id AS BIGINT) AS user_id,
       CAST(date_trunc('month', workout_date) AS DATE) AS activity_month,
       CAST(count(*) AS BIGINT) AS workouts_done
FROM workouts
GROUP BY 1, 2

SELECT workout_id, user_id, workout_date, workout_time, workout_type, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY workout_id ORDER BY loaded_at) AS rn FROM workouts
) r
WHERE rn = 1

SELECT 'workouts' AS table_name, 'castable' AS rule, 'workout_time' AS column_name, workout_time AS value, CAST(count(*) AS BIGINT) AS n_rows
FROM workouts
WHERE workout_time IS NOT NULL
  AND NOT regexp_full_match(trim(workout_time, ' '), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?')
GROUP BY workout_time

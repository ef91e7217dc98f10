-- uses: stg_users
SELECT CAST(user_id AS BIGINT) AS user_id, workout_date,
       lpad(regexp_extract(trim(workout_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9])(\.[0-9]+)?)?$', 1), 2, '0')
       || ':' || regexp_extract(trim(workout_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9])(\.[0-9]+)?)?$', 2)
       || ':' || coalesce(nullif(regexp_extract(trim(workout_time, ' '), '^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9])(\.[0-9]+)?)?$', 4), ''), '00') AS workout_time,
       CASE WHEN length(workout_type) > 50 THEN substr(workout_type, 1, 50) ELSE workout_type END AS workout_type
FROM workouts
WHERE (user_id IS NULL OR user_id IN (SELECT user_id FROM stg_users))
  AND workout_date IS NOT NULL AND workout_time IS NOT NULL
  AND regexp_full_match(trim(workout_time, ' '), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?')
  AND (workout_type IS NULL OR length(rtrim(workout_type, ' ')) <= 50)

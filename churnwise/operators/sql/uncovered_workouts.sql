-- uses: core_memberships
SELECT CAST(date_trunc('month', w.workout_date) AS DATE) AS month, CAST(mb.branch_id AS INTEGER) AS branch_id,
       CAST(count(*) AS BIGINT) AS uncovered_checkins, CAST(count(DISTINCT w.user_id) AS BIGINT) AS users
FROM workouts w
LEFT JOIN members mb ON mb.user_id = w.user_id
WHERE NOT EXISTS (SELECT 1 FROM core_memberships ms WHERE ms.user_id = w.user_id AND ms.start_date <= w.workout_date
                  AND (ms.end_date IS NULL OR w.workout_date <= ms.end_date))
GROUP BY 1, 2

-- uses: calendar_months, core_memberships
SELECT c.month, CAST(mb.branch_id AS INTEGER) AS branch_id, CAST(count(DISTINCT w.user_id) AS BIGINT) AS active_users
FROM workouts w
JOIN calendar_months c ON c.month = CAST(date_trunc('month', w.workout_date) AS DATE)
LEFT JOIN members mb ON mb.user_id = w.user_id
WHERE EXISTS (SELECT 1 FROM core_memberships ms WHERE ms.user_id = w.user_id AND ms.start_date <= w.workout_date
              AND (ms.end_date IS NULL OR w.workout_date <= ms.end_date))
GROUP BY 1, 2

-- uses: calendar_months, core_memberships
SELECT c.month, CAST(mb.branch_id AS INTEGER) AS branch_id, ms.plan, CAST(count(DISTINCT ms.user_id) AS BIGINT) AS dormant_users
FROM calendar_months c
JOIN core_memberships ms
  ON CAST(date_trunc('month', ms.start_date) AS DATE) <= c.month AND (ms.end_date IS NULL OR ms.end_date >= c.month)
JOIN members mb ON mb.user_id = ms.user_id
WHERE NOT EXISTS (SELECT 1 FROM workouts w WHERE w.user_id = ms.user_id AND CAST(date_trunc('month', w.workout_date) AS DATE) = c.month)
GROUP BY 1, 2, 3

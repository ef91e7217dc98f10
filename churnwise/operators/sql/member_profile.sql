-- uses: first_membership_cohorts
SELECT CAST(m.user_id AS BIGINT) AS user_id, CAST(m.branch_id AS INTEGER) AS branch_id, f.cohort AS first_cohort,
       CAST(coalesce((SELECT count(DISTINCT s.plan) FROM subscriptions s WHERE s.user_id = m.user_id), 0) AS BIGINT) AS plans_held,
       (SELECT CAST(sum(s.price) AS DECIMAL(20,2)) FROM subscriptions s WHERE s.user_id = m.user_id) AS lifetime_value,
       CAST((SELECT count(*) FROM workouts w WHERE w.user_id = m.user_id) AS BIGINT) AS workouts_total,
       (SELECT max(w.workout_date) FROM workouts w WHERE w.user_id = m.user_id) AS last_workout_date,
       EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = m.user_id AND s.start_date <= DATE '2025-02-28'
               AND (s.end_date IS NULL OR s.end_date >= DATE '2025-02-28')) AS active_at_as_of
FROM members m
LEFT JOIN first_membership_cohorts f ON f.user_id = m.user_id

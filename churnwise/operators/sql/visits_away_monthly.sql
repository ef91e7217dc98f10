-- uses: member_branch_history
SELECT CAST(date_trunc('month', w.workout_date) AS DATE) AS month, h.branch_id AS home_branch_id, p.branch_id AS visited_branch_id,
       count(*) AS checkins, count(DISTINCT w.user_id) AS visitors
FROM workouts w
JOIN checkin_places p ON p.workout_id = w.workout_id
JOIN member_branch_history h ON h.user_id = w.user_id
     AND w.workout_date BETWEEN coalesce(h.valid_from, DATE '0001-01-01') AND coalesce(h.valid_to, DATE '9999-12-31')
WHERE h.branch_id <> p.branch_id
GROUP BY 1, 2, 3

-- uses: member_branch_history
SELECT v.user_id, v.month, h.branch_id AS home_branch_id,
       arg_max(v.branch_id, v.n * 100 + CASE WHEN v.branch_id = h.branch_id THEN 50 ELSE 10 - v.branch_id END) AS main_branch_id,
       max(v.n) AS main_checkins, coalesce(max(v.n) FILTER (v.branch_id = h.branch_id), 0) AS home_checkins
FROM (SELECT w.user_id, CAST(date_trunc('month', w.workout_date) AS DATE) AS month, p.branch_id, count(*) AS n
      FROM workouts w JOIN checkin_places p ON p.workout_id = w.workout_id WHERE p.branch_id IS NOT NULL GROUP BY 1, 2, 3) v
JOIN member_branch_history h ON h.user_id = v.user_id
     AND last_day(v.month) BETWEEN coalesce(h.valid_from, DATE '0001-01-01') AND coalesce(h.valid_to, DATE '9999-12-31')
GROUP BY 1, 2, 3
HAVING max(v.n) > coalesce(max(v.n) FILTER (v.branch_id = h.branch_id), 0)

SELECT DISTINCT a.user_id,
       a.plan AS plan_a, a.start_date AS start_a, a.end_date AS end_a,
       b.plan AS plan_b, b.start_date AS start_b, b.end_date AS end_b
FROM subscriptions a
JOIN subscriptions b
  ON a.user_id = b.user_id AND a.plan < b.plan COLLATE "C"
 AND a.start_date <= coalesce(b.end_date, DATE '9999-12-31')
 AND b.start_date <= coalesce(a.end_date, DATE '9999-12-31')
WHERE a.user_id IS NOT NULL AND a.plan IS NOT NULL AND b.plan IS NOT NULL
  AND (a.end_date IS NULL OR a.end_date >= a.start_date)
  AND (b.end_date IS NULL OR b.end_date >= b.start_date)

SELECT CAST(date_trunc('month', s.start_date) AS DATE) AS month, CAST(mb.branch_id AS INTEGER) AS branch_id, s.plan,
       CAST(sum(s.price) AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS billing_rows,
       CAST(count(DISTINCT s.user_id) AS BIGINT) AS paying_users
FROM subscriptions s
LEFT JOIN members mb ON mb.user_id = s.user_id
GROUP BY 1, 2, 3

SELECT CAST(mb.branch_id AS INTEGER) AS branch_id, s.plan, CAST(count(DISTINCT s.user_id) AS BIGINT) AS active_members
FROM subscriptions s
LEFT JOIN members mb ON mb.user_id = s.user_id
WHERE s.user_id IS NOT NULL AND s.start_date <= DATE '2025-02-28' AND (s.end_date IS NULL OR s.end_date >= DATE '2025-02-28')
GROUP BY 1, 2

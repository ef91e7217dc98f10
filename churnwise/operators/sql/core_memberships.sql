SELECT CAST(user_id AS BIGINT) AS user_id,
       plan,
       min(start_date) AS start_date,
       CASE WHEN max(end_date) > DATE '2025-02-28' THEN NULL ELSE max(end_date) END AS end_date,
       CAST(sum(price) AS DECIMAL(20,2)) AS ltv
FROM subscriptions
GROUP BY user_id, plan

SELECT CAST(user_id AS BIGINT) AS user_id,
       CAST(date_trunc('month', start_date) AS DATE) AS subscription_month,
       CAST(sum(price) AS DECIMAL(20,2)) AS payment
FROM subscriptions
GROUP BY 1, 2

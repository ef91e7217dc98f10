SELECT 'subscriptions' AS table_name, 'accepted_values' AS rule, 'plan' AS column_name, plan AS value, CAST(count(*) AS BIGINT) AS n_rows
FROM subscriptions
WHERE plan IS NOT NULL AND plan NOT IN ('Basic', 'Standard', 'Pro')
GROUP BY plan

SELECT CAST(user_id AS BIGINT) AS user_id, plan, min(start_date) AS start_date,
       CASE WHEN bool_or(end_date IS NULL) OR max(end_date) > DATE '2025-02-28' THEN NULL ELSE max(end_date) END AS end_date,
       CAST(sum(price) AS DECIMAL(20,2)) AS ltv
FROM (
    SELECT s.*, (
        SELECT count(DISTINCT o.start_date) FROM (
            SELECT DISTINCT x.start_date FROM subscriptions x
            WHERE x.user_id IS NOT DISTINCT FROM s.user_id AND x.plan IS NOT DISTINCT FROM s.plan AND x.start_date <= s.start_date
        ) o
        WHERE NOT EXISTS (
            SELECT 1 FROM subscriptions e
            WHERE e.user_id IS NOT DISTINCT FROM s.user_id AND e.plan IS NOT DISTINCT FROM s.plan
              AND e.start_date < o.start_date
              AND coalesce(e.end_date, DATE '9999-12-31') >= o.start_date - INTERVAL 1 DAY
        )
    ) AS run_no
    FROM subscriptions s
) r
GROUP BY user_id, plan, run_no

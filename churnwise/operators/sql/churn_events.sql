-- uses: core_memberships
SELECT ms.user_id, CAST(date_trunc('month', ms.end_date) AS DATE) AS end_month
FROM core_memberships ms
WHERE ms.end_date IS NOT NULL AND ms.user_id IN (SELECT user_id FROM members)

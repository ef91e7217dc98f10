-- uses: core_memberships
SELECT ms.user_id, CAST(date_trunc('month', ms.start_date) AS DATE) AS cohort,
       CAST(mb.branch_id AS INTEGER) AS branch_id, ms.plan
FROM core_memberships ms
JOIN members mb ON mb.user_id = ms.user_id

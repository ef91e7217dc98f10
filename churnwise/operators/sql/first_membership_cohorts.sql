-- uses: core_memberships
SELECT user_id, CAST(date_trunc('month', start_date) AS DATE) AS cohort, branch_id, plan
FROM (
    SELECT ms.user_id, ms.start_date, ms.plan, CAST(mb.branch_id AS INTEGER) AS branch_id,
           row_number() OVER (PARTITION BY ms.user_id
                              ORDER BY ms.start_date, ms.plan COLLATE "C" ASC NULLS FIRST) AS rn
    FROM core_memberships ms
    JOIN members mb ON mb.user_id = ms.user_id
) r
WHERE rn = 1

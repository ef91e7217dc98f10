-- uses: core_cohorts
SELECT cohort, branch_id, plan, CAST(count(DISTINCT user_id) AS BIGINT) AS initial_users
FROM core_cohorts
GROUP BY 1, 2, 3

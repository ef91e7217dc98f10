-- uses: core_memberships
SELECT * FROM (
    WITH lengths AS (
        SELECT m.branch_id, ms.plan, ms.end_date IS NOT NULL AS ended,
               date_diff('month', ms.start_date, coalesce(ms.end_date, DATE '2025-02-28')) AS months
        FROM core_memberships ms JOIN members m ON m.user_id = ms.user_id
        WHERE ms.start_date <= DATE '2025-02-28' AND (ms.end_date IS NULL OR ms.end_date >= ms.start_date)
    ), grid AS (
        SELECT branch_id, plan, unnest(range(max(months) + 1)) AS months FROM lengths GROUP BY 1, 2
    ), risk AS (
        SELECT g.branch_id, g.plan, g.months, count(*) AS at_risk, count(*) FILTER (l.ended AND l.months = g.months) AS ended
        FROM grid g JOIN lengths l ON l.branch_id = g.branch_id AND l.plan IS NOT DISTINCT FROM g.plan AND l.months >= g.months
        GROUP BY 1, 2, 3
    )
    SELECT CAST(branch_id AS INTEGER) AS branch_id, plan, CAST(months AS INTEGER) AS months, at_risk, ended,
           product(1 - ended / at_risk) OVER (PARTITION BY branch_id, plan ORDER BY months) AS survival
    FROM risk
) result

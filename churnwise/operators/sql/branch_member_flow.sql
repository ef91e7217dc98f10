-- uses: calendar_months, core_memberships, member_branch_history
SELECT month, branch_id, opening, joined, moved_in, moved_out, departed, closing,
       CASE WHEN opening > 0 THEN CAST(round(CAST(100 * departed AS DECIMAL(20, 6)) / opening, 2) AS DECIMAL(20, 2)) END AS churn
FROM (
    SELECT month, b.branch_id, count(*) FILTER (o = b.branch_id) AS opening, count(*) FILTER (c = b.branch_id AND o IS NULL) AS joined,
           count(*) FILTER (c = b.branch_id AND o <> c) AS moved_in, count(*) FILTER (o = b.branch_id AND o <> c) AS moved_out,
           count(*) FILTER (o = b.branch_id AND c IS NULL) AS departed, count(*) FILTER (c = b.branch_id) AS closing
    FROM (
        SELECT cal.month, h.user_id, max(h.branch_id) FILTER (d.day = cal.month) AS o, max(h.branch_id) FILTER (d.day > cal.month) AS c
        FROM calendar_months cal
        CROSS JOIN LATERAL (SELECT unnest([cal.month, CAST(cal.month + INTERVAL 1 MONTH AS DATE)]) AS day) d
        JOIN core_memberships ms ON ms.start_date < d.day AND (ms.end_date IS NULL OR ms.end_date >= d.day)
        JOIN member_branch_history h ON h.user_id = ms.user_id
             AND d.day BETWEEN coalesce(h.valid_from, DATE '0001-01-01') AND coalesce(h.valid_to, DATE '9999-12-31')
        GROUP BY 1, 2
    ) sides, (SELECT DISTINCT branch_id FROM member_branch_history) b
    WHERE b.branch_id IN (o, c)
    GROUP BY 1, 2
) counts
